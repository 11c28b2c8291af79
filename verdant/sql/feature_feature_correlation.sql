-- Spearman, symmetric Theil's U or correlation ratio for every pair of specimen features.
WITH num AS (
  SELECT p.column_a, p.column_b, p.x, p.y FROM specimens, LATERAL (VALUES
    ('petal_length_cm', 'petal_width_cm', petal_length_cm, petal_width_cm),
    ('petal_length_cm', 'sepal_length_cm', petal_length_cm, sepal_length_cm),
    ('petal_length_cm', 'sepal_width_cm', petal_length_cm, sepal_width_cm),
    ('petal_width_cm', 'sepal_length_cm', petal_width_cm, sepal_length_cm),
    ('petal_width_cm', 'sepal_width_cm', petal_width_cm, sepal_width_cm),
    ('sepal_length_cm', 'sepal_width_cm', sepal_length_cm, sepal_width_cm)) p(column_a, column_b, x, y)
  WHERE p.x IS NOT NULL AND NOT isnan(p.x) AND NOT isinf(p.x) AND p.y IS NOT NULL AND NOT isnan(p.y) AND NOT isinf(p.y)),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY column_a, column_b ORDER BY x)
              + (count(*) OVER (PARTITION BY column_a, column_b, x) - 1) / 2.0 AS rx,
            rank() OVER (PARTITION BY column_a, column_b ORDER BY y)
              + (count(*) OVER (PARTITION BY column_a, column_b, y) - 1) / 2.0 AS ry FROM num),
sp AS (SELECT column_a, column_b, 'spearman' AS method, CASE WHEN NOT isnan(corr(rx, ry)) THEN corr(rx, ry) END AS value
       FROM ranked GROUP BY ALL),
hc AS (SELECT coalesce(habitat, chr(0)) AS a, coalesce(station_code, chr(0)) AS b, count(*) AS n FROM specimens GROUP BY ALL),
tot AS (SELECT sum(n) AS t FROM hc),
ent AS (SELECT
  (SELECT -sum(p * ln(p)) FROM (SELECT sum(n) / (SELECT t FROM tot) AS p FROM hc GROUP BY a)) AS ha,
  (SELECT -sum(p * ln(p)) FROM (SELECT sum(n) / (SELECT t FROM tot) AS p FROM hc GROUP BY b)) AS hb,
  (SELECT -sum(p * ln(p)) FROM (SELECT n / (SELECT t FROM tot) AS p FROM hc)) AS hab),
tu AS (SELECT 'habitat' AS column_a, 'station_code' AS column_b, 'theil_u' AS method,
              CASE WHEN ha + hb = 0 THEN 0.0 ELSE 2 * (ha + hb - hab) / (ha + hb) END AS value FROM ent),
mx AS (
  SELECT p.column_a, p.column_b, p.x, coalesce(p.cat, chr(0)) AS cat FROM specimens, LATERAL (VALUES
    ('habitat', 'petal_length_cm', petal_length_cm, habitat), ('habitat', 'petal_width_cm', petal_width_cm, habitat),
    ('habitat', 'sepal_length_cm', sepal_length_cm, habitat), ('habitat', 'sepal_width_cm', sepal_width_cm, habitat),
    ('petal_length_cm', 'station_code', petal_length_cm, station_code),
    ('petal_width_cm', 'station_code', petal_width_cm, station_code),
    ('sepal_length_cm', 'station_code', sepal_length_cm, station_code),
    ('sepal_width_cm', 'station_code', sepal_width_cm, station_code)) p(column_a, column_b, x, cat)
  WHERE p.x IS NOT NULL AND NOT isnan(p.x) AND NOT isinf(p.x)),
g AS (SELECT column_a, column_b, cat, count(*) AS k, avg(x) AS m FROM mx GROUP BY ALL),
o AS (SELECT column_a, column_b, avg(x) AS mu, sum(x * x) - count(*) * avg(x) * avg(x) AS sst FROM mx GROUP BY ALL),
b AS (SELECT g.column_a, g.column_b, sum(k * (m - mu) * (m - mu)) AS ssb, any_value(sst) AS sst
      FROM g JOIN o USING (column_a, column_b) GROUP BY ALL),
cr AS (SELECT column_a, column_b, 'correlation_ratio' AS method,
              CASE WHEN sst <= 0 THEN 0.0 ELSE sqrt(least(greatest(ssb / sst, 0), 1)) END AS value FROM b),
u AS (SELECT * FROM sp UNION ALL SELECT * FROM tu UNION ALL SELECT * FROM cr)
SELECT column_a, column_b, method, value, CASE WHEN abs(value) > 0.9 THEN 'fail' ELSE 'pass' END AS status FROM u
