-- Rows and non-null values per label and feature column of the forward-filled train features.
WITH f AS (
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
  SELECT p.pair_seq, p.user_id, p.merchant_id, p.label,
         CAST(last_value(c.age_range IGNORE NULLS) OVER w AS INTEGER) AS age_range,
         CAST(last_value(c.gender IGNORE NULLS) OVER w AS INTEGER) AS gender,
         CAST(last_value(a.total_logs IGNORE NULLS) OVER w AS BIGINT) AS total_logs,
         CAST(last_value(a.unique_item_ids IGNORE NULLS) OVER w AS BIGINT) AS unique_item_ids,
         CAST(last_value(a.categories IGNORE NULLS) OVER w AS BIGINT) AS categories,
         CAST(last_value(a.browse_days IGNORE NULLS) OVER w AS BIGINT) AS browse_days,
         CAST(last_value(a.one_clicks IGNORE NULLS) OVER w AS BIGINT) AS one_clicks,
         CAST(last_value(a.shopping_carts IGNORE NULLS) OVER w AS BIGINT) AS shopping_carts,
         CAST(last_value(a.purchase_times IGNORE NULLS) OVER w AS BIGINT) AS purchase_times,
         CAST(last_value(a.favourite_times IGNORE NULLS) OVER w AS BIGINT) AS favourite_times
  FROM train_pairs p
  LEFT JOIN codes c ON c.user_id = p.user_id
  LEFT JOIN activity a ON a.user_id = p.user_id AND a.merchant_id = p.merchant_id
  WINDOW w AS (ORDER BY p.pair_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  
)
SELECT CAST(label AS INTEGER) AS label, 'age_range' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(age_range) AS BIGINT) AS non_null FROM f GROUP BY label
UNION ALL
SELECT CAST(label AS INTEGER) AS label, 'gender' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(gender) AS BIGINT) AS non_null FROM f GROUP BY label
UNION ALL
SELECT CAST(label AS INTEGER) AS label, 'total_logs' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(total_logs) AS BIGINT) AS non_null FROM f GROUP BY label
UNION ALL
SELECT CAST(label AS INTEGER) AS label, 'unique_item_ids' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(unique_item_ids) AS BIGINT) AS non_null FROM f GROUP BY label
UNION ALL
SELECT CAST(label AS INTEGER) AS label, 'categories' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(categories) AS BIGINT) AS non_null FROM f GROUP BY label
UNION ALL
SELECT CAST(label AS INTEGER) AS label, 'browse_days' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(browse_days) AS BIGINT) AS non_null FROM f GROUP BY label
UNION ALL
SELECT CAST(label AS INTEGER) AS label, 'one_clicks' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(one_clicks) AS BIGINT) AS non_null FROM f GROUP BY label
UNION ALL
SELECT CAST(label AS INTEGER) AS label, 'shopping_carts' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(shopping_carts) AS BIGINT) AS non_null FROM f GROUP BY label
UNION ALL
SELECT CAST(label AS INTEGER) AS label, 'purchase_times' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(purchase_times) AS BIGINT) AS non_null FROM f GROUP BY label
UNION ALL
SELECT CAST(label AS INTEGER) AS label, 'favourite_times' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(favourite_times) AS BIGINT) AS non_null FROM f GROUP BY label
