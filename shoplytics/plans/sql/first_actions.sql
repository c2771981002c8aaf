-- The row with the smallest log_seq for every (user_id, item_id).
SELECT log_seq, user_id, item_id, cat_id, seller_id, brand_id, time_stamp, action_type
FROM user_log
WHERE item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY log_seq) = 1
