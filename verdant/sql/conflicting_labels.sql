-- Labelled rows whose features also occur with another label.
WITH g AS (SELECT count(*) AS n, count(DISTINCT target) AS k FROM specimens WHERE target IS NOT NULL
           GROUP BY sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, habitat, soil_ph, station_code, collector)
SELECT sum(n)::BIGINT AS n_labelled, count(*) FILTER (k >= 2)::BIGINT AS n_conflicting_groups,
       coalesce(sum(n) FILTER (k >= 2), 0)::BIGINT AS n_conflicting_rows,
       coalesce(sum(n) FILTER (k >= 2), 0) / sum(n) AS conflicting_share,
       CASE WHEN coalesce(sum(n) FILTER (k >= 2), 0) > 0 THEN 'fail' ELSE 'pass' END AS status
FROM g
