-- Pearson, Spearman and Kendall tau-b of measurement pairs and Cramer's V of category pairs per side.
WITH pair AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY collected_at ASC NULLS LAST, specimen_id, ingested_at)
                      <= floor(count(*) OVER () * 0.7::DOUBLE) THEN 'baseline' ELSE 'current' END AS side
  FROM specimens),
num AS (
  SELECT side, p.column_a, p.column_b, p.x, p.y FROM pair, LATERAL (VALUES
    ('petal_length_cm', 'petal_width_cm', petal_length_cm, petal_width_cm),
    ('petal_length_cm', 'sepal_length_cm', petal_length_cm, sepal_length_cm),
    ('petal_length_cm', 'sepal_width_cm', petal_length_cm, sepal_width_cm),
    ('petal_width_cm', 'sepal_length_cm', petal_width_cm, sepal_length_cm),
    ('petal_width_cm', 'sepal_width_cm', petal_width_cm, sepal_width_cm),
    ('sepal_length_cm', 'sepal_width_cm', sepal_length_cm, sepal_width_cm)) p(column_a, column_b, x, y)
  WHERE p.x IS NOT NULL AND NOT isnan(p.x) AND NOT isinf(p.x) AND p.y IS NOT NULL AND NOT isnan(p.y) AND NOT isinf(p.y)),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY side, column_a, column_b ORDER BY x)
              + (count(*) OVER (PARTITION BY side, column_a, column_b, x) - 1) / 2.0 AS rx,
            rank() OVER (PARTITION BY side, column_a, column_b ORDER BY y)
              + (count(*) OVER (PARTITION BY side, column_a, column_b, y) - 1) / 2.0 AS ry
  FROM num),
pe AS (SELECT side, column_a, column_b, 'pearson' AS method,
              CASE WHEN count(*) >= 2 AND NOT isnan(corr(x, y)) THEN corr(x, y) END AS value,
              'spearman' AS m2, CASE WHEN count(*) >= 2 AND NOT isnan(corr(rx, ry)) THEN corr(rx, ry) END AS v2
       FROM ranked GROUP BY side, column_a, column_b),
cells AS (SELECT side, column_a, column_b, x, y, count(*) AS n FROM num GROUP BY ALL),
s AS (SELECT a.side, a.column_a, a.column_b,
             sum(a.n * b.n * sign(a.x - b.x) * sign(a.y - b.y)) / 2 AS s
      FROM cells a JOIN cells b USING (side, column_a, column_b) GROUP BY ALL),
tx AS (SELECT side, column_a, column_b, sum(m * (m - 1) / 2) AS t FROM
         (SELECT side, column_a, column_b, x, sum(n) AS m FROM cells GROUP BY ALL) GROUP BY ALL),
ty AS (SELECT side, column_a, column_b, sum(m * (m - 1) / 2) AS t FROM
         (SELECT side, column_a, column_b, y, sum(n) AS m FROM cells GROUP BY ALL) GROUP BY ALL),
tot AS (SELECT side, column_a, column_b, sum(n) AS n FROM cells GROUP BY ALL),
kd AS (SELECT side, column_a, column_b, 'kendall' AS method,
              CASE WHEN (n * (n - 1) / 2 - tx.t) * (n * (n - 1) / 2 - ty.t) > 0
                   THEN s / sqrt((n * (n - 1) / 2 - tx.t) * (n * (n - 1) / 2 - ty.t)) END AS value
       FROM s JOIN tx USING (side, column_a, column_b) JOIN ty USING (side, column_a, column_b)
              JOIN tot USING (side, column_a, column_b)),
cat AS (
  SELECT side, p.column_a, p.column_b, p.a, p.b FROM pair, LATERAL (VALUES
    ('habitat', 'station_code', habitat, station_code),
    ('habitat', 'target', habitat, target::VARCHAR),
    ('station_code', 'target', station_code, target::VARCHAR)) p(column_a, column_b, a, b)),
cc AS (SELECT side, column_a, column_b, a, b, count(*) AS o FROM cat GROUP BY ALL),
ra AS (SELECT side, column_a, column_b, a, sum(o) AS r FROM cc GROUP BY ALL),
rb AS (SELECT side, column_a, column_b, b, sum(o) AS c FROM cc GROUP BY ALL),
chi AS (SELECT cc.side, cc.column_a, cc.column_b, sum(o) AS n, sum(o * o / (r * c)) AS q,
               count(DISTINCT coalesce(cc.a, chr(0) || 'null')) AS nr, count(DISTINCT coalesce(cc.b, chr(0) || 'null')) AS nc
        FROM cc JOIN ra ON cc.side = ra.side AND cc.column_a = ra.column_a AND cc.column_b = ra.column_b
                           AND cc.a IS NOT DISTINCT FROM ra.a
                JOIN rb ON cc.side = rb.side AND cc.column_a = rb.column_a AND cc.column_b = rb.column_b
                           AND cc.b IS NOT DISTINCT FROM rb.b
        GROUP BY ALL),
cv AS (SELECT side, column_a, column_b, 'cramers_v' AS method,
              CASE WHEN least(nr + 0, nc + 0) <= 1 THEN 0.0
                   ELSE sqrt(greatest(n * (q - 1), 0) / (n * (least(nr, nc) - 1))) END AS value FROM chi)
SELECT side, column_a, column_b, method, value FROM pe
UNION ALL SELECT side, column_a, column_b, m2, v2 FROM pe
UNION ALL SELECT side, column_a, column_b, method, value FROM kd
UNION ALL SELECT side, column_a, column_b, method, value FROM cv
