-- Distinct users per normalized gender code (-1 for unknown).
WITH norm AS (
  SELECT DISTINCT user_id, coalesce(nullif(gender, 2), -1) AS gender FROM user_info
), codes(gender) AS (VALUES (-1), (0), (1))
SELECT CAST(codes.gender AS INTEGER) AS gender, CAST(count(norm.user_id) AS BIGINT) AS users
FROM codes LEFT JOIN norm ON norm.gender = codes.gender
GROUP BY codes.gender
