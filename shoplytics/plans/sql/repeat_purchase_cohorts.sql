WITH bought AS (
    SELECT DISTINCT user_id, seller_id, time_stamp // 100 AS month
    FROM user_log WHERE action_type = 2 AND seller_id IS NOT NULL AND time_stamp IS NOT NULL),
first AS (SELECT user_id, seller_id, min(month) AS cohort_month FROM bought GROUP BY user_id, seller_id),
sizes AS (SELECT cohort_month, count(*) AS customers FROM first GROUP BY cohort_month),
seen AS (SELECT cohort_month, month, count(*) AS active FROM bought JOIN first USING (user_id, seller_id) GROUP BY cohort_month, month)
SELECT s.cohort_month, m.month, s.customers, coalesce(seen.active, 0) AS active, coalesce(seen.active, 0)::DOUBLE / s.customers AS share
FROM sizes s
JOIN (SELECT DISTINCT month FROM bought) m ON m.month >= s.cohort_month
LEFT JOIN seen ON seen.cohort_month = s.cohort_month AND seen.month = m.month
