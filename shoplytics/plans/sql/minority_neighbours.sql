-- Five nearest other label-1 pairs of every label-1 pair (Euclidean, ties by pair_seq).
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

), m AS (
  SELECT pair_seq,
         CAST(coalesce(age_range, -1) AS DOUBLE) AS age_range,
         CAST(coalesce(gender, -1) AS DOUBLE) AS gender,
         CAST(coalesce(total_logs, 0) AS DOUBLE) AS total_logs,
         CAST(coalesce(unique_item_ids, 0) AS DOUBLE) AS unique_item_ids,
         CAST(coalesce(categories, 0) AS DOUBLE) AS categories,
         CAST(coalesce(browse_days, 0) AS DOUBLE) AS browse_days,
         CAST(coalesce(one_clicks, 0) AS DOUBLE) AS one_clicks,
         CAST(coalesce(shopping_carts, 0) AS DOUBLE) AS shopping_carts,
         CAST(coalesce(purchase_times, 0) AS DOUBLE) AS purchase_times,
         CAST(coalesce(favourite_times, 0) AS DOUBLE) AS favourite_times
  FROM f WHERE label = 1
), d AS (
  SELECT a.pair_seq, b.pair_seq AS neighbour_seq, (a.age_range - b.age_range) * (a.age_range - b.age_range) + (a.gender - b.gender) * (a.gender - b.gender) + (a.total_logs - b.total_logs) * (a.total_logs - b.total_logs) + (a.unique_item_ids - b.unique_item_ids) * (a.unique_item_ids - b.unique_item_ids) + (a.categories - b.categories) * (a.categories - b.categories) + (a.browse_days - b.browse_days) * (a.browse_days - b.browse_days) + (a.one_clicks - b.one_clicks) * (a.one_clicks - b.one_clicks) + (a.shopping_carts - b.shopping_carts) * (a.shopping_carts - b.shopping_carts) + (a.purchase_times - b.purchase_times) * (a.purchase_times - b.purchase_times) + (a.favourite_times - b.favourite_times) * (a.favourite_times - b.favourite_times) AS d2
  FROM m a JOIN m b ON a.pair_seq <> b.pair_seq
)
SELECT pair_seq, neighbour_seq, CAST(rn AS INTEGER) AS neighbour_rank, sqrt(d2) AS distance
FROM (SELECT *, row_number() OVER (PARTITION BY pair_seq ORDER BY d2, neighbour_seq) AS rn FROM d)
WHERE rn <= 5
