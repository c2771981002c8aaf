-- Age-band shares among sale-day buyers matched to distinct qualifying profiles.
WITH buyers AS (
  SELECT DISTINCT user_id FROM user_log WHERE time_stamp = 1111 AND action_type = 2
), profiles AS (
  SELECT DISTINCT user_id, age_range, gender FROM user_info
  WHERE gender IN (0, 1) AND (age_range IS NULL OR age_range <> 0)
), p AS (
  SELECT CASE pr.age_range WHEN 1 THEN '<18' WHEN 2 THEN '18-24' WHEN 3 THEN '25-29'
              WHEN 4 THEN '30-34' WHEN 5 THEN '35-39' WHEN 6 THEN '40-49'
              WHEN 7 THEN '>=50' WHEN 8 THEN '>=50' END AS band
  FROM buyers b JOIN profiles pr ON pr.user_id = b.user_id
), bands(age_band) AS (VALUES ('<18'), ('18-24'), ('25-29'), ('30-34'), ('35-39'), ('40-49'), ('>=50'))
SELECT bands.age_band,
       CAST((SELECT count(*) FROM p WHERE p.band = bands.age_band) AS BIGINT) AS buyers,
       CAST((SELECT count(*) FROM p) AS BIGINT) AS total,
       CAST((SELECT count(*) FROM p WHERE p.band = bands.age_band) AS DOUBLE)
         / NULLIF((SELECT count(*) FROM p), 0) AS share
FROM bands
