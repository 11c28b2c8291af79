-- Quartiles, mean, whiskers within 1.5 IQR and outlier counts per side and measurement.
WITH pair AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY collected_at ASC NULLS LAST, specimen_id, ingested_at)
                      <= floor(count(*) OVER () * 0.7::DOUBLE) THEN 'baseline' ELSE 'current' END AS side
  FROM specimens),
long AS (
  SELECT side, f.feature, f.value FROM pair,
  LATERAL (VALUES ('sepal_length_cm', sepal_length_cm), ('sepal_width_cm', sepal_width_cm),
                  ('petal_length_cm', petal_length_cm), ('petal_width_cm', petal_width_cm)) f(feature, value)
  WHERE f.value IS NOT NULL AND NOT isnan(f.value) AND NOT isinf(f.value)),
q AS (SELECT side, feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3, avg(value) AS mean, count(*) AS n FROM long GROUP BY ALL),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS flo, q3 + 1.5 * (q3 - q1) AS fhi FROM q)
SELECT f.side, f.feature, q1, median, q3, mean,
       least(min(value) FILTER (value >= flo), q1) AS whisker_low,
       greatest(max(value) FILTER (value <= fhi), q3) AS whisker_high,
       count(*) FILTER (value < flo OR value > fhi)::BIGINT AS n_outliers, n::BIGINT AS n
FROM f JOIN long USING (side, feature) GROUP BY f.side, f.feature, q1, median, q3, mean, n
