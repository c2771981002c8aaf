-- Distinct users per normalized age code and gender.
WITH norm AS (
  SELECT DISTINCT user_id, coalesce(nullif(age_range, 0), -1) AS age_range,
         coalesce(nullif(gender, 2), -1) AS gender
  FROM user_info
), codes(age_range) AS (VALUES (-1), (1), (2), (3), (4), (5), (6), (7), (8))
SELECT CAST(codes.age_range AS INTEGER) AS age_range,
       CAST(count(DISTINCT CASE WHEN norm.gender = -1 THEN norm.user_id END) AS BIGINT) AS unknown_gender,
       CAST(count(DISTINCT CASE WHEN norm.gender = 0 THEN norm.user_id END) AS BIGINT) AS female,
       CAST(count(DISTINCT CASE WHEN norm.gender = 1 THEN norm.user_id END) AS BIGINT) AS male
FROM codes LEFT JOIN norm ON norm.age_range = codes.age_range
GROUP BY codes.age_range
