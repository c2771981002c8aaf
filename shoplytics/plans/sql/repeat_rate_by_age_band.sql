-- Per age band of the pair's user: labelled pairs, repeat buyers (label 1) and their share.
WITH codes AS (
  SELECT user_id, max(coalesce(nullif(age_range, 0), -1)) AS age_range FROM user_info GROUP BY user_id
), banded AS (
  SELECT p.label,
         CASE c.age_range WHEN 1 THEN '<18' WHEN 2 THEN '18-24' WHEN 3 THEN '25-29'
              WHEN 4 THEN '30-34' WHEN 5 THEN '35-39' WHEN 6 THEN '40-49'
              WHEN 7 THEN '>=50' WHEN 8 THEN '>=50' ELSE 'unknown' END AS age_band
  FROM train_pairs p LEFT JOIN codes c ON c.user_id = p.user_id
), bands(age_band) AS (VALUES ('<18'), ('18-24'), ('25-29'), ('30-34'), ('35-39'), ('40-49'), ('>=50'), ('unknown'))
SELECT bands.age_band,
       CAST(count(banded.label) AS BIGINT) AS pairs,
       CAST(count(CASE WHEN banded.label = 1 THEN 1 END) AS BIGINT) AS repeat_buyers,
       CAST(count(CASE WHEN banded.label = 1 THEN 1 END) AS DOUBLE) / NULLIF(count(banded.label), 0) AS repeat_rate
FROM bands LEFT JOIN banded ON banded.age_band = bands.age_band
GROUP BY bands.age_band
