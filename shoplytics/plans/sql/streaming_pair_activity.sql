-- Streamed: Exact activity counts per (user_id, seller_id as merchant_id).
SELECT user_id, merchant_id,
       CAST(total_logs AS BIGINT) AS total_logs,
       CAST(unique_item_ids AS BIGINT) AS unique_item_ids,
       CAST(categories AS BIGINT) AS categories,
       CAST(browse_days AS BIGINT) AS browse_days,
       CAST(one_clicks AS BIGINT) AS one_clicks,
       CAST(shopping_carts AS BIGINT) AS shopping_carts,
       CAST(purchase_times AS BIGINT) AS purchase_times,
       CAST(favourite_times AS BIGINT) AS favourite_times
FROM (
  SELECT user_id, seller_id AS merchant_id,
         count(item_id) AS total_logs,
         count(DISTINCT item_id) AS unique_item_ids,
         count(DISTINCT cat_id) AS categories,
         count(DISTINCT time_stamp) AS browse_days,
         count(CASE WHEN item_id IS NOT NULL AND action_type = 0 THEN 1 END) AS one_clicks,
         count(CASE WHEN item_id IS NOT NULL AND action_type = 1 THEN 1 END) AS shopping_carts,
         count(CASE WHEN item_id IS NOT NULL AND action_type = 2 THEN 1 END) AS purchase_times,
         count(CASE WHEN item_id IS NOT NULL AND action_type = 3 THEN 1 END) AS favourite_times
  FROM user_log WHERE seller_id IS NOT NULL GROUP BY user_id, seller_id
)
