-- Items in either sale-day top 100 with their full and first-non-click scores and ranks.
WITH full_scores AS (
  SELECT item_id, CAST(sum(action_type) AS BIGINT) AS score
  FROM user_log
  WHERE time_stamp = 1111 AND action_type IS NOT NULL AND item_id IS NOT NULL
  GROUP BY item_id
), kept AS (
  SELECT user_id, item_id, action_type,
         row_number() OVER (PARTITION BY user_id, item_id ORDER BY log_seq) AS rn
  FROM user_log
  WHERE time_stamp = 1111 AND action_type IS NOT NULL AND action_type <> 0 AND item_id IS NOT NULL
), dedup_scores AS (
  SELECT item_id, CAST(sum(action_type) AS BIGINT) AS score FROM kept WHERE rn = 1 GROUP BY item_id
), full_top AS (
  SELECT item_id, CAST(row_number() OVER (ORDER BY score DESC, item_id) AS INTEGER) AS full_rank
  FROM full_scores QUALIFY full_rank <= 100
), dedup_top AS (
  SELECT item_id, CAST(row_number() OVER (ORDER BY score DESC, item_id) AS INTEGER) AS dedup_rank
  FROM dedup_scores QUALIFY dedup_rank <= 100
), keys AS (
  SELECT item_id FROM full_top UNION SELECT item_id FROM dedup_top
)
SELECT k.item_id,
       CAST(coalesce(f.score, 0) AS BIGINT) AS full_score,
       CAST(coalesce(d.score, 0) AS BIGINT) AS dedup_score,
       ft.full_rank, dt.dedup_rank
FROM keys k
LEFT JOIN full_scores f ON f.item_id = k.item_id
LEFT JOIN dedup_scores d ON d.item_id = k.item_id
LEFT JOIN full_top ft ON ft.item_id = k.item_id
LEFT JOIN dedup_top dt ON dt.item_id = k.item_id
