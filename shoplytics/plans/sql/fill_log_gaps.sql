SELECT l.log_seq, l.user_id, l.item_id, coalesce(l.cat_id, c.usual) AS cat_id, coalesce(l.seller_id, s.usual) AS seller_id,
       coalesce(l.brand_id, b.usual) AS brand_id, l.time_stamp, l.action_type,
       (l.cat_id IS NULL AND c.usual IS NOT NULL)::INT + (l.seller_id IS NULL AND s.usual IS NOT NULL)::INT + (l.brand_id IS NULL AND b.usual IS NOT NULL)::INT AS filled
FROM user_log l
LEFT JOIN (SELECT item_id, cat_id AS usual FROM (SELECT item_id, cat_id, row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, cat_id) AS place FROM user_log WHERE item_id IS NOT NULL AND cat_id IS NOT NULL GROUP BY item_id, cat_id) WHERE place = 1) c ON c.item_id = l.item_id
LEFT JOIN (SELECT item_id, seller_id AS usual FROM (SELECT item_id, seller_id, row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, seller_id) AS place FROM user_log WHERE item_id IS NOT NULL AND seller_id IS NOT NULL GROUP BY item_id, seller_id) WHERE place = 1) s ON s.item_id = l.item_id
LEFT JOIN (SELECT item_id, brand_id AS usual FROM (SELECT item_id, brand_id, row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, brand_id) AS place FROM user_log WHERE item_id IS NOT NULL AND brand_id IS NOT NULL GROUP BY item_id, brand_id) WHERE place = 1) b ON b.item_id = l.item_id
