-- Per day: distinct users per action code and the share of clicking users who also bought.
WITH u AS (
  SELECT time_stamp, user_id,
         max(CASE WHEN action_type = 0 THEN 1 ELSE 0 END) AS a0,
         max(CASE WHEN action_type = 1 THEN 1 ELSE 0 END) AS a1,
         max(CASE WHEN action_type = 2 THEN 1 ELSE 0 END) AS a2,
         max(CASE WHEN action_type = 3 THEN 1 ELSE 0 END) AS a3
  FROM user_log
  WHERE time_stamp IS NOT NULL AND action_type IN (0, 1, 2, 3)
  GROUP BY time_stamp, user_id
)
SELECT CAST(time_stamp AS INTEGER) AS time_stamp,
       CAST(sum(a0) AS BIGINT) AS clickers, CAST(sum(a1) AS BIGINT) AS carters,
       CAST(sum(a2) AS BIGINT) AS buyers, CAST(sum(a3) AS BIGINT) AS favouriters,
       CAST(sum(a0 * a2) AS DOUBLE) / NULLIF(sum(a0), 0) AS purchase_rate
FROM u GROUP BY time_stamp
