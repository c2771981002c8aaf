-- First five rows in log_seq order.
SELECT CAST(row_number() OVER (ORDER BY log_seq) AS INTEGER) AS position,
       log_seq, user_id, item_id, cat_id, seller_id, brand_id, time_stamp, action_type
FROM user_log ORDER BY log_seq LIMIT 5
