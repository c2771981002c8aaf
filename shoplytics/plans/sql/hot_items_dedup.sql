-- Top 100 sale-day items counting each user's first non-click action per item.
WITH kept AS (
  SELECT user_id, item_id, action_type,
         row_number() OVER (PARTITION BY user_id, item_id ORDER BY log_seq) AS rn
  FROM user_log
  WHERE time_stamp = 1111 AND action_type IS NOT NULL AND action_type <> 0 AND item_id IS NOT NULL
), scores AS (
  SELECT item_id, CAST(sum(action_type) AS BIGINT) AS score FROM kept WHERE rn = 1 GROUP BY item_id
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, item_id) AS INTEGER) AS rank, item_id, score
FROM scores ORDER BY score DESC, item_id LIMIT 100
