-- Drift test per column from its kind, distinct values and baseline size.
WITH pair AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY collected_at ASC NULLS LAST, specimen_id, ingested_at)
                      <= floor(count(*) OVER () * 0.7::DOUBLE) THEN 'baseline' ELSE 'current' END AS side
  FROM specimens),
v AS (SELECT side, f.column_name, f.kind, f.value FROM pair, LATERAL (VALUES
        ('sepal_length_cm', 'numeric', CASE WHEN NOT isnan(sepal_length_cm) THEN sepal_length_cm::VARCHAR END),
        ('sepal_width_cm', 'numeric', CASE WHEN NOT isnan(sepal_width_cm) THEN sepal_width_cm::VARCHAR END),
        ('petal_length_cm', 'numeric', CASE WHEN NOT isnan(petal_length_cm) THEN petal_length_cm::VARCHAR END),
        ('petal_width_cm', 'numeric', CASE WHEN NOT isnan(petal_width_cm) THEN petal_width_cm::VARCHAR END),
        ('habitat', 'categorical', habitat), ('station_code', 'categorical', station_code),
        ('target', 'categorical', target::VARCHAR)) f(column_name, kind, value) WHERE f.value IS NOT NULL),
s AS (SELECT column_name, kind, count(DISTINCT value) AS nd, count(*) FILTER (side = 'baseline') AS nb FROM v GROUP BY ALL),
t AS (SELECT *, CASE WHEN nb <= 1000 THEN
                  CASE WHEN kind = 'categorical' OR nd <= 5 THEN CASE WHEN nd <= 2 THEN 'z_test' ELSE 'chi_square' END
                       ELSE 'ks' END
                ELSE CASE WHEN kind = 'categorical' OR nd <= 5 THEN 'jensen_shannon' ELSE 'wasserstein' END END AS test
      FROM s)
SELECT column_name, kind, nd::BIGINT AS n_distinct, nb::BIGINT AS n_baseline, test,
       CASE WHEN test IN ('z_test', 'chi_square', 'ks') THEN 0.05::DOUBLE ELSE 0.1::DOUBLE END AS threshold
FROM t
