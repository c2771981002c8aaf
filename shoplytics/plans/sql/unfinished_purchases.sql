WITH known AS (SELECT * FROM user_log WHERE item_id IS NOT NULL AND time_stamp IS NOT NULL AND action_type IS NOT NULL),
bought AS (SELECT user_id, item_id, max(time_stamp) AS day FROM known WHERE action_type = 2 GROUP BY user_id, item_id)
SELECT k.user_id, k.item_id, count(*) FILTER (k.action_type = 1) AS carts, count(*) FILTER (k.action_type = 3) AS favourites,
       min(k.time_stamp) AS first_day, max(k.time_stamp) AS last_day, any_value(b.day) IS NOT NULL AS bought_before
FROM known k LEFT JOIN bought b ON b.user_id = k.user_id AND b.item_id = k.item_id
WHERE k.action_type IN (1, 3) AND (b.day IS NULL OR k.time_stamp > b.day)
GROUP BY k.user_id, k.item_id
