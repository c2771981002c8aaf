-- Pair features to score with 0 for missing counts and -1 for missing codes.
WITH codes AS (
  SELECT user_id, max(coalesce(nullif(age_range, 0), -1)) AS age_range,
         max(coalesce(nullif(gender, 2), -1)) AS gender
  FROM user_info GROUP BY user_id
), activity AS (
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
SELECT p.pair_seq, p.user_id, p.merchant_id,
       CAST(coalesce(c.age_range, -1) AS INTEGER) AS age_range,
       CAST(coalesce(c.gender, -1) AS INTEGER) AS gender,
       CAST(coalesce(a.total_logs, 0) AS BIGINT) AS total_logs,
       CAST(coalesce(a.unique_item_ids, 0) AS BIGINT) AS unique_item_ids,
       CAST(coalesce(a.categories, 0) AS BIGINT) AS categories,
       CAST(coalesce(a.browse_days, 0) AS BIGINT) AS browse_days,
       CAST(coalesce(a.one_clicks, 0) AS BIGINT) AS one_clicks,
       CAST(coalesce(a.shopping_carts, 0) AS BIGINT) AS shopping_carts,
       CAST(coalesce(a.purchase_times, 0) AS BIGINT) AS purchase_times,
       CAST(coalesce(a.favourite_times, 0) AS BIGINT) AS favourite_times
FROM test_pairs p
LEFT JOIN codes c ON c.user_id = p.user_id
LEFT JOIN activity a ON a.user_id = p.user_id AND a.merchant_id = p.merchant_id
