-- Streamed: rows per (time_stamp, action_type) among rows with both non-null.
SELECT CAST(time_stamp AS INTEGER) AS time_stamp, CAST(action_type AS INTEGER) AS action_type,
       CAST(count(*) AS BIGINT) AS rows
FROM user_log WHERE time_stamp IS NOT NULL AND action_type IS NOT NULL
GROUP BY time_stamp, action_type
