-- Class sizes before and after rebalancing.
WITH n AS (SELECT count(CASE WHEN label = 1 THEN 1 END) AS n1, count(CASE WHEN label = 0 THEN 1 END) AS n0 FROM train_pairs)
SELECT stage, CAST(label AS INTEGER) AS label, CAST(rows AS BIGINT) AS rows FROM (
  SELECT 'original' AS stage, 1 AS label, n1 AS rows FROM n UNION ALL
  SELECT 'original', 0, n0 FROM n UNION ALL
  SELECT 'undersampled', 1, n1 FROM n UNION ALL
  SELECT 'undersampled', 0, n1 FROM n UNION ALL
  SELECT 'oversampled', 1, n0 FROM n UNION ALL
  SELECT 'oversampled', 0, n0 FROM n)
