-- Jensen-Shannon distance of each later month's predicted-class shares from the first 70% of predictions.
WITH s AS (SELECT DISTINCT score_id, scored_at, predicted FROM scoring_log),
p AS (SELECT *, CASE WHEN row_number() OVER (ORDER BY scored_at, score_id) <= floor(count(*) OVER () * 0.7::DOUBLE)
                     THEN 'baseline' ELSE 'current' END AS side FROM s),
b AS (SELECT predicted, count(*) / sum(count(*)) OVER () AS p FROM p WHERE side = 'baseline' GROUP BY predicted),
c AS (SELECT date_trunc('month', scored_at)::DATE AS month, predicted, count(*) AS nc FROM p WHERE side = 'current' GROUP BY ALL),
m AS (SELECT DISTINCT month FROM c),
grid AS (SELECT m.month, x.predicted FROM m, (SELECT predicted FROM b UNION SELECT predicted FROM c) x),
g AS (SELECT grid.month, coalesce(b.p, 0) AS p, coalesce(c.nc, 0) / sum(coalesce(c.nc, 0)) OVER (PARTITION BY grid.month) AS q,
             sum(coalesce(c.nc, 0)) OVER (PARTITION BY grid.month) AS n
      FROM grid LEFT JOIN b USING (predicted) LEFT JOIN c ON c.month = grid.month AND c.predicted = grid.predicted),
kl AS (SELECT month, any_value(n) AS n,
              sum(CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END) AS kp,
              sum(CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END) AS kq FROM g GROUP BY month)
SELECT month, n::BIGINT AS n, sqrt(greatest((kp + kq) / 2, 0)) AS distance, sqrt(greatest((kp + kq) / 2, 0)) >= 0.1 AS drifted
FROM kl
