-- Distinct users per age band, unknown included.
WITH banded AS (
  SELECT DISTINCT user_id,
         CASE age_range WHEN 1 THEN '<18' WHEN 2 THEN '18-24' WHEN 3 THEN '25-29'
              WHEN 4 THEN '30-34' WHEN 5 THEN '35-39' WHEN 6 THEN '40-49'
              WHEN 7 THEN '>=50' WHEN 8 THEN '>=50' ELSE 'unknown' END AS age_band
  FROM user_info
), bands(age_band) AS (VALUES ('<18'), ('18-24'), ('25-29'), ('30-34'), ('35-39'), ('40-49'), ('>=50'), ('unknown'))
SELECT bands.age_band, CAST(count(banded.user_id) AS BIGINT) AS users
FROM bands LEFT JOIN banded ON banded.age_band = bands.age_band
GROUP BY bands.age_band
