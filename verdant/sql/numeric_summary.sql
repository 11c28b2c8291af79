-- Count, missing, infinite, moments, quartiles, extremes, distinct values and mode per side and measurement.
WITH pair AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY collected_at ASC NULLS LAST, specimen_id, ingested_at)
                      <= floor(count(*) OVER () * 0.7::DOUBLE) THEN 'baseline' ELSE 'current' END AS side
  FROM specimens),
raw AS (
  SELECT side, f.feature, f.value FROM pair,
  LATERAL (VALUES ('sepal_length_cm', sepal_length_cm), ('sepal_width_cm', sepal_width_cm),
                  ('petal_length_cm', petal_length_cm), ('petal_width_cm', petal_width_cm)) f(feature, value)),
ok AS (SELECT * FROM raw WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)),
vc AS (SELECT side, feature, value, count(*) AS n FROM ok GROUP BY ALL),
md AS (SELECT side, feature, count(*) AS nd, arg_min(value, (-n, value)) AS mode FROM vc GROUP BY ALL),
st AS (SELECT side, feature,
              count(*) FILTER (value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)) AS cnt,
              count(*) FILTER (value IS NULL OR isnan(value)) AS miss,
              count(*) FILTER (value IS NOT NULL AND isinf(value)) AS inf FROM raw GROUP BY ALL),
m AS (SELECT side, feature, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS mn,
             quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
             max(value) AS mx FROM ok GROUP BY ALL)
SELECT st.side, st.feature, cnt::BIGINT AS count, miss::BIGINT AS n_missing, inf::BIGINT AS n_infinite, mean, std,
       mn AS min, p25, p50, p75, mx AS max, coalesce(nd, 0)::BIGINT AS n_distinct, mode
FROM st LEFT JOIN m USING (side, feature) LEFT JOIN md USING (side, feature)
