-- 20 equal-width bins per side and measurement over that side's own range; empty bins included.
WITH pair AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY collected_at ASC NULLS LAST, specimen_id, ingested_at)
                      <= floor(count(*) OVER () * 0.7::DOUBLE) THEN 'baseline' ELSE 'current' END AS side
  FROM specimens),
long AS (
  SELECT side, f.feature, f.value FROM pair,
  LATERAL (VALUES ('sepal_length_cm', sepal_length_cm), ('sepal_width_cm', sepal_width_cm),
                  ('petal_length_cm', petal_length_cm), ('petal_width_cm', petal_width_cm)) f(feature, value)
  WHERE f.value IS NOT NULL AND NOT isnan(f.value) AND NOT isinf(f.value)),
rng AS (SELECT side, feature, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
               CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
        FROM long GROUP BY side, feature),
w AS (SELECT *, (hi - lo) / 20.0 AS w FROM rng),
b AS (SELECT l.side, l.feature,
             1 + (SELECT count(*) FROM range(1, 20) e(i) WHERE l.value >= w.lo + e.i * w.w) AS bin
      FROM long l JOIN w USING (side, feature)),
c AS (SELECT side, feature, bin, count(*) AS n FROM b GROUP BY ALL),
grid AS (SELECT side, feature, lo, w, g.bin FROM w, range(1, 21) g(bin))
SELECT grid.side, grid.feature, grid.bin::INTEGER AS bin, lo + (grid.bin - 1) * w AS lower, lo + grid.bin * w AS upper,
       coalesce(c.n, 0)::BIGINT AS n
FROM grid LEFT JOIN c ON grid.side = c.side AND grid.feature = c.feature AND grid.bin = c.bin
