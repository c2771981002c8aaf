-- Distinct users per normalized age code (-1 for unknown).
WITH norm AS (
  SELECT DISTINCT user_id, coalesce(nullif(age_range, 0), -1) AS age_range FROM user_info
), codes(age_range) AS (VALUES (-1), (1), (2), (3), (4), (5), (6), (7), (8))
SELECT CAST(codes.age_range AS INTEGER) AS age_range, CAST(count(norm.user_id) AS BIGINT) AS users
FROM codes LEFT JOIN norm ON norm.age_range = codes.age_range
GROUP BY codes.age_range
