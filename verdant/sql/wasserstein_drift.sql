-- Wasserstein-1 distance per measurement over the baseline population deviation (at least 0.001).
WITH pair AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY collected_at ASC NULLS LAST, specimen_id, ingested_at)
                      <= floor(count(*) OVER () * 0.7::DOUBLE) THEN 'baseline' ELSE 'current' END AS side
  FROM specimens),
long AS (
  SELECT side, f.feature, f.value FROM pair,
  LATERAL (VALUES ('sepal_length_cm', sepal_length_cm), ('sepal_width_cm', sepal_width_cm),
                  ('petal_length_cm', petal_length_cm), ('petal_width_cm', petal_width_cm)) f(feature, value)
  WHERE f.value IS NOT NULL AND NOT isnan(f.value) AND NOT isinf(f.value)),
c AS (SELECT feature, value, count(*) FILTER (side = 'baseline') AS nb, count(*) FILTER (side = 'current') AS nc
      FROM long GROUP BY feature, value),
s AS (SELECT feature, value,
             sum(nb) OVER (PARTITION BY feature ORDER BY value) / sum(nb) OVER (PARTITION BY feature) AS fb,
             sum(nc) OVER (PARTITION BY feature ORDER BY value) / sum(nc) OVER (PARTITION BY feature) AS fc,
             lead(value) OVER (PARTITION BY feature ORDER BY value) AS nv FROM c),
d AS (SELECT feature, sum(abs(fb - fc) * coalesce(nv - value, 0)) AS distance FROM s GROUP BY feature),
sd AS (SELECT feature, stddev_pop(value) AS sd FROM long WHERE side = 'baseline' GROUP BY feature)
SELECT feature, distance, distance / greatest(coalesce(sd, 0), 0.001) AS score,
       distance / greatest(coalesce(sd, 0), 0.001) >= 0.1 AS drifted
FROM d JOIN sd USING (feature)
