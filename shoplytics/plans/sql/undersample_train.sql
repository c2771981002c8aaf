-- All label-1 feature rows plus n1 label-0 rows drawn with replacement by seeded MD5 hashes (seed 17).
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

), major AS (
  SELECT *, row_number() OVER (ORDER BY pair_seq) - 1 AS idx FROM f WHERE label <> 1
), sizes AS (
  SELECT count(CASE WHEN label = 1 THEN 1 END) AS n1, count(CASE WHEN label <> 1 THEN 1 END) AS n0 FROM f
), draws AS (
  SELECT unnest(range(n1)) AS d, n0 FROM sizes WHERE n0 > 0
), picks AS (
  SELECT (('0x' || substr(md5('17:under:' || CAST(d AS VARCHAR)), 1, 15))::BIGINT) % n0 AS idx FROM draws
)
SELECT pair_seq, user_id, merchant_id, label, age_range, gender, total_logs, unique_item_ids, categories, browse_days, one_clicks, shopping_carts, purchase_times, favourite_times FROM f WHERE label = 1
UNION ALL
SELECT m.pair_seq, m.user_id, m.merchant_id, m.label, m.age_range, m.gender, m.total_logs, m.unique_item_ids, m.categories, m.browse_days, m.one_clicks, m.shopping_carts, m.purchase_times, m.favourite_times FROM picks p JOIN major m ON m.idx = p.idx
