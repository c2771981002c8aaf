WITH per_item AS (
  SELECT user_id, item_id, count(*) AS n, count(*) FILTER (action_type <> 0) AS interested
  FROM user_log GROUP BY user_id, item_id
), per_day AS (
  SELECT user_id, time_stamp, count(*) AS n FROM user_log WHERE time_stamp IS NOT NULL GROUP BY user_id, time_stamp
), pace AS (
  SELECT user_id, count(*) AS days, avg(n) AS daily_mean, var_pop(n) AS daily_variance, max(n) AS busiest_day
  FROM per_day GROUP BY user_id
), habits AS (
  SELECT user_id, sum(n)::BIGINT AS actions, sum(interested)::BIGINT AS interested,
         coalesce(sum(n - 1) FILTER (item_id IS NOT NULL), 0)::BIGINT AS "returns"
  FROM per_item GROUP BY user_id
), usual AS (
  SELECT avg(interested / actions) AS interested, avg("returns" / actions) AS "returns" FROM habits
), judged AS (
  SELECT h.user_id, h.actions, h.interested, h."returns", coalesce(days, 0) AS days, coalesce(busiest_day, 0) AS busiest_day,
         coalesce(busiest_day > 1000, false) AS too_busy,
         h.actions * u.interested >= 10 AND h.interested <= h.actions * u.interested / 10 AS only_looks,
         h.actions * u."returns" >= 10 AND h."returns" <= h.actions * u."returns" / 10 AS never_returns,
         coalesce(days >= 10 AND daily_mean >= 5 AND daily_variance <= daily_mean / 4, false) AS steady
  FROM habits h CROSS JOIN usual u LEFT JOIN pace USING (user_id)
)
SELECT * FROM judged WHERE too_busy OR only_looks::INT + never_returns::INT + steady::INT >= 2
