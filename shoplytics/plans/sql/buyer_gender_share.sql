-- Female and male shares among sale-day buyers matched to distinct qualifying profiles.
WITH buyers AS (
  SELECT DISTINCT user_id FROM user_log WHERE time_stamp = 1111 AND action_type = 2
), profiles AS (
  SELECT DISTINCT user_id, age_range, gender FROM user_info
  WHERE gender IN (0, 1) AND (age_range IS NULL OR age_range <> 0)
), p AS (
  SELECT pr.* FROM buyers b JOIN profiles pr ON pr.user_id = b.user_id
), g(gender) AS (VALUES (0), (1))
SELECT CAST(g.gender AS INTEGER) AS gender,
       CAST((SELECT count(*) FROM p WHERE p.gender = g.gender) AS BIGINT) AS buyers,
       CAST((SELECT count(*) FROM p) AS BIGINT) AS total,
       CAST((SELECT count(*) FROM p WHERE p.gender = g.gender) AS DOUBLE)
         / NULLIF((SELECT count(*) FROM p), 0) AS share
FROM g
