-- Per column of user_log: position, type, non-null count and row count.
WITH s AS (SELECT count(*) AS total_rows, count(log_seq) AS n1, count(user_id) AS n2, count(item_id) AS n3, count(cat_id) AS n4, count(seller_id) AS n5, count(brand_id) AS n6, count(time_stamp) AS n7, count(action_type) AS n8 FROM user_log),
c(position, column_name, data_type) AS (VALUES (1, 'log_seq', 'bigint'), (2, 'user_id', 'bigint'), (3, 'item_id', 'bigint'), (4, 'cat_id', 'bigint'), (5, 'seller_id', 'bigint'), (6, 'brand_id', 'bigint'), (7, 'time_stamp', 'int'), (8, 'action_type', 'int'))
SELECT CAST(c.position AS INTEGER) AS position, c.column_name, c.data_type,
       CAST(CASE c.position WHEN 1 THEN s.n1 WHEN 2 THEN s.n2 WHEN 3 THEN s.n3 WHEN 4 THEN s.n4 WHEN 5 THEN s.n5 WHEN 6 THEN s.n6 WHEN 7 THEN s.n7 WHEN 8 THEN s.n8 END AS BIGINT) AS non_null,
       CAST(s.total_rows AS BIGINT) AS rows
FROM c, s
