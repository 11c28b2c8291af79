-- Distinct valid deliveries with the station code trimmed and upper-cased.
WITH d AS (SELECT DISTINCT * FROM specimens),
t AS (SELECT d.*, upper(regexp_replace(station_code, '^\s+|\s+$', '', 'g')) AS code FROM d)
SELECT specimen_id, code AS station_code, collected_at, ingested_at, sepal_length_cm, sepal_width_cm, petal_length_cm,
       petal_width_cm, habitat, soil_ph, collector, batch_id, notes, target
FROM t
WHERE code IN (SELECT station_code FROM stations) AND collected_at IS NOT NULL
  AND sepal_length_cm > 0 AND sepal_width_cm > 0 AND petal_length_cm > 0 AND petal_width_cm > 0
  AND NOT isnan(sepal_length_cm) AND NOT isnan(sepal_width_cm) AND NOT isnan(petal_length_cm) AND NOT isnan(petal_width_cm)
