-- Top 100 sellers over all days among users with an age code 1-4, first action per user and item.
WITH kept AS (
  SELECT user_id, item_id, seller_id, action_type,
         row_number() OVER (PARTITION BY user_id, item_id ORDER BY log_seq) AS rn
  FROM user_log
  WHERE action_type IS NOT NULL AND item_id IS NOT NULL
    AND user_id IN (SELECT user_id FROM user_info WHERE age_range IN (1, 2, 3, 4))
), scores AS (
  SELECT seller_id, CAST(sum(action_type) AS BIGINT) AS score
  FROM kept WHERE rn = 1 AND seller_id IS NOT NULL GROUP BY seller_id
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, seller_id) AS INTEGER) AS rank, seller_id, score
FROM scores ORDER BY score DESC, seller_id LIMIT 100
