WITH bought AS (SELECT DISTINCT user_id, item_id FROM user_log WHERE action_type = 2 AND item_id IS NOT NULL),
buyers AS (SELECT item_id, count(*) AS n FROM bought GROUP BY item_id)
SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS buyers_both, any_value(a.n) AS buyers_a, any_value(b.n) AS buyers_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT user_id) FROM bought) / (any_value(a.n)::DOUBLE * any_value(b.n)) AS lift
FROM bought x
JOIN bought y ON x.user_id = y.user_id AND x.item_id < y.item_id
JOIN buyers a ON a.item_id = x.item_id
JOIN buyers b ON b.item_id = y.item_id
GROUP BY x.item_id, y.item_id
HAVING count(*) >= 2
