-- Distinct non-null values per column; one or none fails.
WITH d AS (
  SELECT 'specimen_id' AS column_name, count(DISTINCT specimen_id) AS n FROM specimens UNION ALL
  SELECT 'station_code', count(DISTINCT station_code) FROM specimens UNION ALL
  SELECT 'collected_at', count(DISTINCT collected_at) FROM specimens UNION ALL
  SELECT 'ingested_at', count(DISTINCT ingested_at) FROM specimens UNION ALL
  SELECT 'sepal_length_cm', count(DISTINCT sepal_length_cm) FROM specimens UNION ALL
  SELECT 'sepal_width_cm', count(DISTINCT sepal_width_cm) FROM specimens UNION ALL
  SELECT 'petal_length_cm', count(DISTINCT petal_length_cm) FROM specimens UNION ALL
  SELECT 'petal_width_cm', count(DISTINCT petal_width_cm) FROM specimens UNION ALL
  SELECT 'habitat', count(DISTINCT habitat) FROM specimens UNION ALL
  SELECT 'soil_ph', count(DISTINCT soil_ph) FROM specimens UNION ALL
  SELECT 'collector', count(DISTINCT collector) FROM specimens UNION ALL
  SELECT 'batch_id', count(DISTINCT batch_id) FROM specimens UNION ALL
  SELECT 'notes', count(DISTINCT notes) FROM specimens UNION ALL
  SELECT 'target', count(DISTINCT target) FROM specimens)
SELECT column_name, n::BIGINT AS n_distinct, CASE WHEN n <= 1 THEN 'fail' ELSE 'pass' END AS status FROM d
