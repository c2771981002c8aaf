-- Original feature rows plus n0 - n1 Borderline-SMOTE rows (seed 17): seeds are label-1 rows whose
-- ten nearest other rows hold at least five, but not only, label-0 rows; a seeded draw picks a
-- seed x, one of its five nearest label-1 rows y and u in [0, 1); each feature is x + u * (y - x).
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

), filled AS (
  SELECT pair_seq, user_id, merchant_id, label,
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
  FROM f
), m AS (
  SELECT *, row_number() OVER (ORDER BY pair_seq) - 1 AS sidx FROM filled WHERE label = 1
), da AS (
  SELECT a.pair_seq, b.pair_seq AS other, b.label AS other_label, (a.age_range - b.age_range) * (a.age_range - b.age_range) + (a.gender - b.gender) * (a.gender - b.gender) + (a.total_logs - b.total_logs) * (a.total_logs - b.total_logs) + (a.unique_item_ids - b.unique_item_ids) * (a.unique_item_ids - b.unique_item_ids) + (a.categories - b.categories) * (a.categories - b.categories) + (a.browse_days - b.browse_days) * (a.browse_days - b.browse_days) + (a.one_clicks - b.one_clicks) * (a.one_clicks - b.one_clicks) + (a.shopping_carts - b.shopping_carts) * (a.shopping_carts - b.shopping_carts) + (a.purchase_times - b.purchase_times) * (a.purchase_times - b.purchase_times) + (a.favourite_times - b.favourite_times) * (a.favourite_times - b.favourite_times) AS d2
  FROM m a JOIN filled b ON a.pair_seq <> b.pair_seq
), hood AS (
  SELECT pair_seq, count(*) AS n_found, count(CASE WHEN other_label <> 1 THEN 1 END) AS n_major
  FROM (SELECT *, row_number() OVER (PARTITION BY pair_seq ORDER BY d2, other) AS rn FROM da)
  WHERE rn <= 10 GROUP BY pair_seq
), seeds AS (
  SELECT h.pair_seq, row_number() OVER (ORDER BY h.pair_seq) - 1 AS sidx
  FROM hood h WHERE h.n_major * 2 >= 10 AND h.n_major < h.n_found
), nseeds AS (
  SELECT count(*) AS ns FROM seeds
), d AS (
  SELECT a.pair_seq, b.pair_seq AS neighbour_id, (a.age_range - b.age_range) * (a.age_range - b.age_range) + (a.gender - b.gender) * (a.gender - b.gender) + (a.total_logs - b.total_logs) * (a.total_logs - b.total_logs) + (a.unique_item_ids - b.unique_item_ids) * (a.unique_item_ids - b.unique_item_ids) + (a.categories - b.categories) * (a.categories - b.categories) + (a.browse_days - b.browse_days) * (a.browse_days - b.browse_days) + (a.one_clicks - b.one_clicks) * (a.one_clicks - b.one_clicks) + (a.shopping_carts - b.shopping_carts) * (a.shopping_carts - b.shopping_carts) + (a.purchase_times - b.purchase_times) * (a.purchase_times - b.purchase_times) + (a.favourite_times - b.favourite_times) * (a.favourite_times - b.favourite_times) AS d2
  FROM m a JOIN m b ON a.pair_seq <> b.pair_seq
), nn AS (
  SELECT pair_seq, neighbour_id, rn AS neighbour_rank
  FROM (SELECT *, row_number() OVER (PARTITION BY pair_seq ORDER BY d2, neighbour_id) AS rn FROM d)
  WHERE rn <= 5
), nn_count AS (
  SELECT pair_seq, count(*) AS n FROM nn GROUP BY pair_seq
), sizes AS (
  SELECT count(CASE WHEN label = 1 THEN 1 END) AS n1, count(CASE WHEN label <> 1 THEN 1 END) AS n0 FROM filled
), draws AS (
  SELECT unnest(range(n0 - n1)) AS draw, ns FROM sizes, nseeds WHERE n0 > n1 AND ns > 0
), picked AS (
  SELECT draw, ('0x' || substr(md5('17:borderline-x:' || CAST(draw AS VARCHAR)), 1, 15))::BIGINT % ns AS sidx,
         CAST(('0x' || substr(md5('17:borderline-u:' || CAST(draw AS VARCHAR)), 1, 15))::BIGINT AS DOUBLE) / 1152921504606846976.0 AS u
  FROM draws
), xs AS (
  SELECT p.draw, p.u, m.*, c.n AS nn_n,
         CASE WHEN c.n > 0 THEN ('0x' || substr(md5('17:borderline-y:' || CAST(p.draw AS VARCHAR)), 1, 15))::BIGINT % c.n + 1 END AS pick_rank
  FROM picked p JOIN seeds sd ON sd.sidx = p.sidx JOIN m ON m.pair_seq = sd.pair_seq
  LEFT JOIN nn_count c ON c.pair_seq = m.pair_seq
), syn AS (
  SELECT x.age_range + x.u * (coalesce(y.age_range, x.age_range) - x.age_range) AS age_range, x.gender + x.u * (coalesce(y.gender, x.gender) - x.gender) AS gender, x.total_logs + x.u * (coalesce(y.total_logs, x.total_logs) - x.total_logs) AS total_logs, x.unique_item_ids + x.u * (coalesce(y.unique_item_ids, x.unique_item_ids) - x.unique_item_ids) AS unique_item_ids, x.categories + x.u * (coalesce(y.categories, x.categories) - x.categories) AS categories, x.browse_days + x.u * (coalesce(y.browse_days, x.browse_days) - x.browse_days) AS browse_days, x.one_clicks + x.u * (coalesce(y.one_clicks, x.one_clicks) - x.one_clicks) AS one_clicks, x.shopping_carts + x.u * (coalesce(y.shopping_carts, x.shopping_carts) - x.shopping_carts) AS shopping_carts, x.purchase_times + x.u * (coalesce(y.purchase_times, x.purchase_times) - x.purchase_times) AS purchase_times, x.favourite_times + x.u * (coalesce(y.favourite_times, x.favourite_times) - x.favourite_times) AS favourite_times
  FROM xs x
  LEFT JOIN nn ON nn.pair_seq = x.pair_seq AND nn.neighbour_rank = x.pick_rank
  LEFT JOIN m y ON y.pair_seq = nn.neighbour_id
)
SELECT pair_seq, user_id, merchant_id, CAST(label AS INTEGER) AS label, false AS is_synthetic, age_range, gender, total_logs, unique_item_ids, categories, browse_days, one_clicks, shopping_carts, purchase_times, favourite_times
FROM filled
UNION ALL
SELECT CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), 1, true, age_range, gender, total_logs, unique_item_ids, categories, browse_days, one_clicks, shopping_carts, purchase_times, favourite_times
FROM syn
