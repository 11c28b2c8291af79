-- Per measurement: baseline and current mean and sample deviation, relative change of the mean.
WITH pair AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY collected_at ASC NULLS LAST, specimen_id, ingested_at)
                      <= floor(count(*) OVER () * 0.7::DOUBLE) THEN 'baseline' ELSE 'current' END AS side
  FROM specimens),
long AS (
  SELECT side, f.feature, f.v FROM pair,
  LATERAL (VALUES ('sepal_length_cm', sepal_length_cm), ('sepal_width_cm', sepal_width_cm),
                  ('petal_length_cm', petal_length_cm), ('petal_width_cm', petal_width_cm)) f(feature, v)
  WHERE f.v IS NOT NULL AND NOT isnan(f.v) AND NOT isinf(f.v)),
s AS (
  SELECT feature, avg(v) FILTER (side = 'baseline') AS bm, avg(v) FILTER (side = 'current') AS cm,
         stddev_samp(v) FILTER (side = 'baseline') AS bs, stddev_samp(v) FILTER (side = 'current') AS cs
  FROM long GROUP BY feature)
SELECT feature, round(bm, 4) AS baseline_mean, round(cm, 4) AS current_mean,
       round((cm - bm) / nullif(bm, 0) * 100, 2) AS mean_change_pct,
       round(bs, 4) AS baseline_std, round(cs, 4) AS current_std
FROM s
