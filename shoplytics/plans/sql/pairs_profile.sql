-- Per column of both pair tables: position, type, non-null count and row count.
SELECT * FROM (
WITH s AS (SELECT count(*) AS total_rows, count(pair_seq) AS n1, count(user_id) AS n2, count(merchant_id) AS n3, count(label) AS n4 FROM train_pairs),
c(position, column_name, data_type) AS (VALUES (1, 'pair_seq', 'bigint'), (2, 'user_id', 'bigint'), (3, 'merchant_id', 'bigint'), (4, 'label', 'int'))
SELECT 'train_pairs' AS table_name, CAST(c.position AS INTEGER) AS position, c.column_name, c.data_type,
       CAST(CASE c.position WHEN 1 THEN s.n1 WHEN 2 THEN s.n2 WHEN 3 THEN s.n3 WHEN 4 THEN s.n4 END AS BIGINT) AS non_null,
       CAST(s.total_rows AS BIGINT) AS rows
FROM c, s
) UNION ALL SELECT * FROM (
WITH s AS (SELECT count(*) AS total_rows, count(pair_seq) AS n1, count(user_id) AS n2, count(merchant_id) AS n3, count(prob) AS n4 FROM test_pairs),
c(position, column_name, data_type) AS (VALUES (1, 'pair_seq', 'bigint'), (2, 'user_id', 'bigint'), (3, 'merchant_id', 'bigint'), (4, 'prob', 'double'))
SELECT 'test_pairs' AS table_name, CAST(c.position AS INTEGER) AS position, c.column_name, c.data_type,
       CAST(CASE c.position WHEN 1 THEN s.n1 WHEN 2 THEN s.n2 WHEN 3 THEN s.n3 WHEN 4 THEN s.n4 END AS BIGINT) AS non_null,
       CAST(s.total_rows AS BIGINT) AS rows
FROM c, s
)
