-- Wasserstein score of each month of current rows against the whole baseline.
WITH pair AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY collected_at ASC NULLS LAST, specimen_id, ingested_at)
                      <= floor(count(*) OVER () * 0.7::DOUBLE) THEN 'baseline' ELSE 'current' END AS side
  FROM specimens),
long AS (
  SELECT side, date_trunc('month', collected_at)::DATE AS month, f.feature, f.value FROM pair,
  LATERAL (VALUES ('sepal_length_cm', sepal_length_cm), ('sepal_width_cm', sepal_width_cm),
                  ('petal_length_cm', petal_length_cm), ('petal_width_cm', petal_width_cm)) f(feature, value)
  WHERE f.value IS NOT NULL AND NOT isnan(f.value) AND NOT isinf(f.value)),
b AS (SELECT feature, value, count(*) AS nb FROM long WHERE side = 'baseline' GROUP BY ALL),
c AS (SELECT month, feature, value, count(*) AS nc FROM long WHERE side = 'current' AND month IS NOT NULL GROUP BY ALL),
mf AS (SELECT DISTINCT month, feature FROM c),
vc AS (SELECT month, feature, value, sum(nb) AS nb, sum(nc) AS nc FROM (
         SELECT month, feature, value, 0 AS nb, nc FROM c
         UNION ALL SELECT mf.month, b.feature, b.value, b.nb, 0 FROM mf JOIN b USING (feature)) GROUP BY ALL),
s AS (SELECT month, feature, value, sum(nc) OVER w0 AS n,
             sum(nb) OVER w / sum(nb) OVER w0 AS fb, sum(nc) OVER w / sum(nc) OVER w0 AS fc,
             lead(value) OVER w AS nv FROM vc
      WINDOW w AS (PARTITION BY month, feature ORDER BY value), w0 AS (PARTITION BY month, feature)),
d AS (SELECT month, feature, any_value(n) AS n, sum(abs(fb - fc) * coalesce(nv - value, 0)) AS w FROM s GROUP BY ALL),
sd AS (SELECT feature, stddev_pop(value) AS sd FROM long WHERE side = 'baseline' GROUP BY feature)
SELECT month, feature, n::BIGINT AS n, w / greatest(coalesce(sd, 0), 0.001) AS score,
       w / greatest(coalesce(sd, 0), 0.001) >= 0.1 AS drifted
FROM d JOIN sd USING (feature)
