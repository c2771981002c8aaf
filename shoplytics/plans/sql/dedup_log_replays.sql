-- One row per distinct log_seq.
SELECT DISTINCT log_seq, user_id, item_id, cat_id, seller_id, brand_id, time_stamp, action_type
FROM user_log
