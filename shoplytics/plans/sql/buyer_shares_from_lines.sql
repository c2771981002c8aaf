-- Gender and age-band shares of sale-day buyers from raw lines.
WITH s AS (
  SELECT line_seq, file_name, line_no, line,
         regexp_replace(line, '\r$', '') AS body
  FROM log_lines
), d AS (
  SELECT *, string_split(regexp_replace(body, ',+$', ''), ',') AS f FROM s
), dl AS (
  SELECT *, f[1] AS u, f[2] AS i, f[3] AS c, f[4] AS m, f[5] AS b, f[6] AS t, f[7] AS a
  FROM d WHERE line <> 'user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type' AND len(f) = 7
), buyers AS (
  SELECT DISTINCT u FROM dl WHERE t = '1111' AND a = '2'
), profiles AS (
  SELECT DISTINCT user_id, age_range, gender FROM user_info
  WHERE gender IS NOT NULL AND gender <> 2 AND (age_range IS NULL OR age_range <> 0)
), p AS (
  SELECT pr.gender,
         CASE pr.age_range WHEN 1 THEN '<18' WHEN 2 THEN '18-24' WHEN 3 THEN '25-29'
              WHEN 4 THEN '30-34' WHEN 5 THEN '35-39' WHEN 6 THEN '40-49'
              WHEN 7 THEN '>=50' WHEN 8 THEN '>=50' END AS band
  FROM buyers b JOIN profiles pr ON CAST(pr.user_id AS VARCHAR) = b.u
), g(dimension, group_name) AS (VALUES ('gender', '0'), ('gender', '1'), ('age', '<18'), ('age', '18-24'),
     ('age', '25-29'), ('age', '30-34'), ('age', '35-39'), ('age', '40-49'), ('age', '>=50')),
cnt AS (
  SELECT g.dimension, g.group_name,
         (SELECT count(*) FROM p WHERE (g.dimension = 'gender' AND CAST(p.gender AS VARCHAR) = g.group_name)
                                    OR (g.dimension = 'age' AND p.band = g.group_name)) AS buyers,
         (SELECT count(*) FROM p) AS total
  FROM g
)
SELECT dimension, group_name, CAST(buyers AS BIGINT) AS buyers, CAST(total AS BIGINT) AS total,
       CAST(buyers AS DOUBLE) / NULLIF(total, 0) AS share
FROM cnt
