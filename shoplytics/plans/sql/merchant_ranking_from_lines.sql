-- Top 100 sale-day merchant keys of users with age code 1-3 and known gender, from raw lines.
WITH s AS (
  SELECT line_seq, file_name, line_no, line,
         regexp_replace(line, '\r$', '') AS body
  FROM log_lines
), d AS (
  SELECT *, string_split(regexp_replace(body, ',+$', ''), ',') AS f FROM s
), dl AS (
  SELECT *, f[1] AS u, f[2] AS i, f[3] AS c, f[4] AS m, f[5] AS b, f[6] AS t, f[7] AS a
  FROM d WHERE line <> 'user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type' AND len(f) = 7
), scores AS (
  SELECT m AS merchant_key, CAST(sum(TRY_CAST(a AS BIGINT)) AS BIGINT) AS score
  FROM dl WHERE t = '1111' AND regexp_full_match(a, '[+-]?[0-9]+') AND TRY_CAST(a AS BIGINT) IS NOT NULL
    AND u IN (SELECT CAST(user_id AS VARCHAR) FROM user_info WHERE age_range IN (1, 2, 3) AND gender IS NOT NULL)
  GROUP BY m
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, merchant_key) AS INTEGER) AS rank, merchant_key, score
FROM scores ORDER BY score DESC, merchant_key LIMIT 100
