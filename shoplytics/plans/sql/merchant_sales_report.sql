SELECT CASE GROUPING(seller_id) * 2 + GROUPING(month) WHEN 0 THEN 'merchant_month' WHEN 1 THEN 'merchant' WHEN 2 THEN 'month' ELSE 'total' END AS level,
       seller_id AS merchant_id, month, count(DISTINCT user_id) AS visitors, count(DISTINCT user_id) FILTER (action_type = 2) AS buyers,
       count(*) FILTER (action_type = 2) AS purchases, count(DISTINCT user_id) FILTER (action_type = 2) / count(DISTINCT user_id) AS conversion
FROM (SELECT *, time_stamp // 100 AS month FROM user_log WHERE seller_id IS NOT NULL AND time_stamp IS NOT NULL)
GROUP BY GROUPING SETS ((seller_id, month), (seller_id), (month), ())
