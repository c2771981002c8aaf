-- Rows per action code 0-3.
WITH codes(action_type) AS (VALUES (0), (1), (2), (3))
SELECT CAST(codes.action_type AS INTEGER) AS action_type, CAST(count(l.action_type) AS BIGINT) AS rows
FROM codes LEFT JOIN user_log l ON l.action_type = codes.action_type
GROUP BY codes.action_type
