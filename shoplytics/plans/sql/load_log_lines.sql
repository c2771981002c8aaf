-- The action log after loading: existing rows plus one typed row per valid line of log_lines.
WITH s AS (
  SELECT line_seq, file_name, line_no, line,
         regexp_replace(line, '\r$', '') AS body
  FROM log_lines
), d AS (
  SELECT *, string_split(regexp_replace(body, ',+$', ''), ',') AS f FROM s
), dl AS (
  SELECT *, f[1] AS u, f[2] AS i, f[3] AS c, f[4] AS m, f[5] AS b, f[6] AS t, f[7] AS a
  FROM d WHERE line <> 'user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type' AND len(f) = 7
)
SELECT line_seq AS log_seq, CAST(u AS BIGINT) AS user_id,
       CAST(nullif(i, '') AS BIGINT) AS item_id, CAST(nullif(c, '') AS BIGINT) AS cat_id,
       CAST(nullif(m, '') AS BIGINT) AS seller_id, CAST(nullif(b, '') AS BIGINT) AS brand_id,
       CAST(t AS INTEGER) AS time_stamp, CAST(a AS INTEGER) AS action_type
FROM dl WHERE regexp_full_match(u, '[0-9]+') AND TRY_CAST(u AS BIGINT) IS NOT NULL
    AND regexp_full_match(i, '[0-9]*') AND (i = '' OR TRY_CAST(i AS BIGINT) IS NOT NULL)
    AND regexp_full_match(c, '[0-9]*') AND (c = '' OR TRY_CAST(c AS BIGINT) IS NOT NULL)
    AND regexp_full_match(m, '[0-9]*') AND (m = '' OR TRY_CAST(m AS BIGINT) IS NOT NULL)
    AND regexp_full_match(b, '[0-9]*') AND (b = '' OR TRY_CAST(b AS BIGINT) IS NOT NULL)
    AND regexp_full_match(t, '[0-9]{4}')
    AND regexp_full_match(a, '[+-]?[0-9]+') AND TRY_CAST(a AS INTEGER) IS NOT NULL
UNION ALL
SELECT log_seq, user_id, item_id, cat_id, seller_id, brand_id, time_stamp, action_type FROM user_log
