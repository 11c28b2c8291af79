-- Two-sample Kolmogorov-Smirnov statistic and its asymptotic p-value per measurement.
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
s AS (SELECT feature, sum(nb) OVER (PARTITION BY feature) AS n, sum(nc) OVER (PARTITION BY feature) AS m,
             abs(sum(nb) OVER (PARTITION BY feature ORDER BY value) / sum(nb) OVER (PARTITION BY feature)
                 - sum(nc) OVER (PARTITION BY feature ORDER BY value) / sum(nc) OVER (PARTITION BY feature)) AS gap
      FROM c),
d AS (SELECT feature, any_value(n) AS n, any_value(m) AS m, max(gap) AS statistic FROM s GROUP BY feature
      HAVING any_value(n) > 0 AND any_value(m) > 0),
l AS (SELECT *, statistic * sqrt(n * m / (n + m)) AS lam FROM d),
p AS (SELECT feature, CASE WHEN lam <= 1e-6 THEN 1.0
        WHEN lam < 1 THEN greatest(0.0, least(1.0, 1 - sqrt(2 * pi()) / lam * (
          SELECT sum(exp(-(2 * k - 1) * (2 * k - 1) * pi() * pi() / (8 * lam * lam))) FROM range(1, 21) r(k))))
        ELSE greatest(0.0, least(1.0, 2 * (SELECT sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * k * k * lam * lam))
                                           FROM range(1, 21) r(k)))) END AS p_value FROM l)
SELECT feature, n::BIGINT AS n_baseline, m::BIGINT AS n_current, statistic, p_value, p_value < 0.05 AS drifted
FROM l JOIN p USING (feature)
