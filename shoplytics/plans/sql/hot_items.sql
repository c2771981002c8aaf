-- Top 100 sale-day items by summed action codes.
SELECT CAST(row_number() OVER (ORDER BY score DESC, item_id) AS INTEGER) AS rank, item_id, score
FROM (SELECT item_id, CAST(sum(action_type) AS BIGINT) AS score
      FROM user_log
      WHERE time_stamp = 1111 AND action_type IS NOT NULL AND item_id IS NOT NULL
      GROUP BY item_id)
ORDER BY score DESC, item_id
LIMIT 100
