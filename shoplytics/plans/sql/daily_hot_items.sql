-- Top 100 items of every day.
WITH scores AS (
  SELECT time_stamp, item_id, CAST(sum(action_type) AS BIGINT) AS score
  FROM user_log
  WHERE time_stamp IS NOT NULL AND action_type IS NOT NULL AND item_id IS NOT NULL
  GROUP BY time_stamp, item_id
), ranked AS (
  SELECT time_stamp,
         CAST(row_number() OVER (PARTITION BY time_stamp ORDER BY score DESC, item_id) AS INTEGER) AS rank,
         item_id, score
  FROM scores
)
SELECT * FROM ranked WHERE rank <= 100
