-- Streamed: Top 100 sale-day sellers among users with an age code 1-3 and a non-null gender.
WITH cohort AS (
  SELECT DISTINCT user_id FROM user_info WHERE age_range IN (1, 2, 3) AND gender IS NOT NULL
), scores AS (
  SELECT seller_id, CAST(sum(action_type) AS BIGINT) AS score
  FROM user_log
  WHERE time_stamp = 1111 AND action_type IS NOT NULL AND seller_id IS NOT NULL
    AND user_id IN (SELECT user_id FROM cohort)
  GROUP BY seller_id
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, seller_id) AS INTEGER) AS rank, seller_id, score
FROM scores ORDER BY score DESC, seller_id LIMIT 100
