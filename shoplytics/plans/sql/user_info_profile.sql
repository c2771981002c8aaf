-- Per column of user_info: position, type, non-null count and row count.
WITH s AS (SELECT count(*) AS total_rows, count(user_id) AS n1, count(age_range) AS n2, count(gender) AS n3 FROM user_info),
c(position, column_name, data_type) AS (VALUES (1, 'user_id', 'bigint'), (2, 'age_range', 'int'), (3, 'gender', 'int'))
SELECT CAST(c.position AS INTEGER) AS position, c.column_name, c.data_type,
       CAST(CASE c.position WHEN 1 THEN s.n1 WHEN 2 THEN s.n2 WHEN 3 THEN s.n3 END AS BIGINT) AS non_null,
       CAST(s.total_rows AS BIGINT) AS rows
FROM c, s
