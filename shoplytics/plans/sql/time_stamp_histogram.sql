-- Nine equal-width bins over the integer day codes; the last bin takes the maximum.
WITH v AS (SELECT CAST(time_stamp AS BIGINT) AS t FROM user_log WHERE time_stamp IS NOT NULL),
s AS (SELECT min(t) AS lo, max(t) AS hi FROM v),
b AS (
  SELECT CASE WHEN s.lo = s.hi THEN 5
              ELSE least(CAST(floor((v.t - s.lo) * 9 / (s.hi - s.lo)) AS INTEGER) + 1, 9) END AS bin
  FROM v, s
), bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 10))
SELECT bins.bin,
       CASE WHEN s.lo = s.hi THEN s.lo - 0.5 + (bins.bin - 1) / 9.0
            ELSE s.lo + (bins.bin - 1) * ((s.hi - s.lo) / 9.0) END AS lower,
       CASE WHEN s.lo = s.hi THEN s.lo - 0.5 + bins.bin / 9.0
            ELSE s.lo + bins.bin * ((s.hi - s.lo) / 9.0) END AS upper,
       CAST((SELECT count(*) FROM b WHERE b.bin = bins.bin) AS BIGINT) AS rows
FROM bins, s
