-- Per collection day and measurement: count, mean and sample deviation of rows ingested within 7 days.
WITH r AS (SELECT DISTINCT * FROM specimens
           WHERE collected_at IS NOT NULL AND ingested_at <= collected_at + INTERVAL 7 DAY),
l AS (SELECT (collected_at AT TIME ZONE 'UTC')::DATE AS day, f.feature,
             CASE WHEN NOT isnan(f.value) AND NOT isinf(f.value) THEN f.value END AS value
      FROM r, LATERAL (VALUES ('sepal_length_cm', sepal_length_cm), ('sepal_width_cm', sepal_width_cm),
                               ('petal_length_cm', petal_length_cm), ('petal_width_cm', petal_width_cm)) f(feature, value))
SELECT day, feature, count(value)::BIGINT AS n, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std
FROM l GROUP BY day, feature
