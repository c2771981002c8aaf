-- Profiles with unknown age (0, NULL) and gender (2, NULL) as -1.
SELECT user_id,
       CAST(coalesce(nullif(age_range, 0), -1) AS INTEGER) AS age_range,
       CAST(coalesce(nullif(gender, 2), -1) AS INTEGER) AS gender
FROM user_info
