-- Per merchant of train_pairs: pairs, repeat buyers (label 1) and their share.
SELECT merchant_id, CAST(count(*) AS BIGINT) AS pairs,
       CAST(count(CASE WHEN label = 1 THEN 1 END) AS BIGINT) AS repeat_buyers,
       count(CASE WHEN label = 1 THEN 1 END) / count(*) AS repeat_rate
FROM train_pairs GROUP BY merchant_id
