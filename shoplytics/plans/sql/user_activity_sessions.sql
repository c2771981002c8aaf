-- Per user: distinct active days, runs of consecutive active days, longest run (days of 2016).
WITH days AS (
  SELECT DISTINCT user_id,
         CAST(try_strptime('2016' || lpad(CAST(time_stamp AS VARCHAR), 4, '0'), '%Y%m%d') AS DATE) AS day
  FROM user_log WHERE time_stamp IS NOT NULL
), valid AS (
  SELECT * FROM days WHERE day IS NOT NULL
), islands AS (
  SELECT user_id, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS island
  FROM valid
), runs AS (
  SELECT user_id, island, count(*) AS length FROM islands GROUP BY user_id, island
)
SELECT user_id, CAST(sum(length) AS BIGINT) AS active_days, CAST(count(*) AS BIGINT) AS runs,
       CAST(max(length) AS BIGINT) AS longest_run
FROM runs GROUP BY user_id
