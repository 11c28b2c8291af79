-- KS test per station between its own first 70% and the rest, in collection order.
WITH s AS (SELECT *, upper(regexp_replace(station_code, '^\s+|\s+$', '', 'g')) AS st FROM specimens),
pair AS (SELECT *, CASE WHEN row_number() OVER (PARTITION BY st ORDER BY collected_at ASC NULLS LAST, specimen_id, ingested_at)
                            <= floor(count(*) OVER (PARTITION BY st) * 0.7::DOUBLE) THEN 'baseline' ELSE 'current' END AS side
         FROM s),
long AS (SELECT st, side, f.feature, f.value FROM pair,
  LATERAL (VALUES ('sepal_length_cm', sepal_length_cm), ('sepal_width_cm', sepal_width_cm),
                  ('petal_length_cm', petal_length_cm), ('petal_width_cm', petal_width_cm)) f(feature, value)
  WHERE f.value IS NOT NULL AND NOT isnan(f.value) AND NOT isinf(f.value)),
c AS (SELECT st, feature, value, count(*) FILTER (side = 'baseline') AS nb, count(*) FILTER (side = 'current') AS nc
      FROM long GROUP BY ALL),
g AS (SELECT st, feature, sum(nb) OVER w0 AS n, sum(nc) OVER w0 AS m,
             abs(sum(nb) OVER w / sum(nb) OVER w0 - sum(nc) OVER w / sum(nc) OVER w0) AS gap
      FROM c WINDOW w AS (PARTITION BY st, feature ORDER BY value), w0 AS (PARTITION BY st, feature)),
d AS (SELECT st, feature, any_value(n) AS n, any_value(m) AS m, max(gap) AS statistic FROM g GROUP BY ALL
      HAVING any_value(n) >= 50 AND any_value(m) >= 50),
l AS (SELECT *, statistic * sqrt(n * m / (n + m)) AS lam FROM d),
p AS (SELECT st, feature, CASE WHEN lam <= 1e-6 THEN 1.0
        WHEN lam < 1 THEN greatest(0.0, least(1.0, 1 - sqrt(2 * pi()) / lam * (
          SELECT sum(exp(-(2 * k - 1) * (2 * k - 1) * pi() * pi() / (8 * lam * lam))) FROM range(1, 21) r(k))))
        ELSE greatest(0.0, least(1.0, 2 * (SELECT sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * k * k * lam * lam))
                                           FROM range(1, 21) r(k)))) END AS p_value FROM l)
SELECT st AS station_code, feature, n::BIGINT AS n_baseline, m::BIGINT AS n_current, statistic, p_value,
       p_value < 0.05 AS drifted
FROM l JOIN p USING (st, feature)
