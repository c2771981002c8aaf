-- Distinct sale-day buyers per raw age code among profiles with age 1-8 and gender 0/1.
SELECT CAST(i.age_range AS INTEGER) AS age_range, CAST(count(DISTINCT b.user_id) AS BIGINT) AS buyers
FROM (SELECT DISTINCT user_id FROM user_log WHERE time_stamp = 1111 AND action_type = 2) b
JOIN user_info i ON i.user_id = b.user_id
WHERE i.gender IN (0, 1) AND i.age_range BETWEEN 1 AND 8
GROUP BY i.age_range
