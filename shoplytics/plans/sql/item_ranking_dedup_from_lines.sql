-- Top 100 sale-day item keys, first non-click line per user and item text.
WITH s AS (
  SELECT line_seq, file_name, line_no, line,
         regexp_replace(line, '\r$', '') AS body
  FROM log_lines
), d AS (
  SELECT *, string_split(regexp_replace(body, ',+$', ''), ',') AS f FROM s
), dl AS (
  SELECT *, f[1] AS u, f[2] AS i, f[3] AS c, f[4] AS m, f[5] AS b, f[6] AS t, f[7] AS a
  FROM d WHERE line <> 'user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type' AND len(f) = 7
), kept AS (
  SELECT u, i, TRY_CAST(a AS BIGINT) AS act,
         row_number() OVER (PARTITION BY u, i ORDER BY line_seq) AS rn
  FROM dl WHERE t = '1111' AND regexp_full_match(a, '[+-]?[0-9]+') AND TRY_CAST(a AS BIGINT) IS NOT NULL AND a <> '0'
), scores AS (
  SELECT i AS item_key, CAST(sum(act) AS BIGINT) AS score FROM kept WHERE rn = 1 GROUP BY i
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, item_key) AS INTEGER) AS rank, item_key, score
FROM scores ORDER BY score DESC, item_key LIMIT 100
