-- KS statistic of each measurement and Cramer's V of each category between the sides of the split.
WITH s AS (SELECT DISTINCT * FROM specimens WHERE target IS NOT NULL),
tot AS (SELECT count(*) AS n, ceil(count(*) * 0.2::DOUBLE)::BIGINT AS t FROM s),
k AS (SELECT target, count(*) AS nk FROM s GROUP BY target),
q0 AS (SELECT target, (nk * t) // n AS base, (nk * t) % n AS rem FROM k, tot),
q AS (SELECT target, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, target)
                                      <= (SELECT t FROM tot) - (SELECT sum(base) FROM q0) THEN 1 ELSE 0 END AS quota
      FROM q0),
h AS (SELECT *, ('0x' || substr(md5('42:split:' || specimen_id || ':' || epoch_us(ingested_at)), 1, 13))::BIGINT AS h
      FROM s),
r AS (SELECT *, row_number() OVER (PARTITION BY target ORDER BY h, specimen_id, ingested_at) AS rn FROM h),
sp AS (SELECT r.*, CASE WHEN rn <= quota THEN 'test' ELSE 'train' END AS split FROM r JOIN q USING (target)),
num AS (SELECT split, f.feature, f.v FROM sp, LATERAL (VALUES ('sepal_length_cm', sepal_length_cm),
          ('sepal_width_cm', sepal_width_cm), ('petal_length_cm', petal_length_cm), ('petal_width_cm', petal_width_cm)) f(feature, v)
        WHERE f.v IS NOT NULL AND NOT isnan(f.v) AND NOT isinf(f.v)),
c AS (SELECT feature, v, count(*) FILTER (split = 'train') AS nb, count(*) FILTER (split = 'test') AS nc FROM num GROUP BY ALL),
g AS (SELECT feature, abs(sum(nb) OVER w / sum(nb) OVER w0 - sum(nc) OVER w / sum(nc) OVER w0) AS gap
      FROM c WINDOW w AS (PARTITION BY feature ORDER BY v), w0 AS (PARTITION BY feature)),
ks AS (SELECT feature, max(gap) AS value FROM g GROUP BY feature),
cat AS (SELECT split, f.feature, f.val FROM sp, LATERAL (VALUES ('habitat', habitat), ('station_code', station_code)) f(feature, val)),
cc AS (SELECT feature, split, coalesce(val, chr(0) || 'null') AS val, count(*) AS o FROM cat GROUP BY ALL),
ra AS (SELECT feature, split, sum(o) AS r FROM cc GROUP BY ALL),
rb AS (SELECT feature, val, sum(o) AS c FROM cc GROUP BY ALL),
chi AS (SELECT cc.feature, sum(o) AS n, sum(o * o / (r * c)) AS q, count(DISTINCT cc.split) AS nr, count(DISTINCT cc.val) AS nk
        FROM cc JOIN ra USING (feature, split) JOIN rb USING (feature, val) GROUP BY cc.feature),
cv AS (SELECT feature, CASE WHEN least(nr, nk) <= 1 THEN 0.0 ELSE sqrt(greatest(n * (q - 1), 0) / (n * (least(nr, nk) - 1))) END AS value FROM chi)
SELECT feature, 'ks' AS method, value, CASE WHEN value >= 0.2 THEN 'fail' ELSE 'pass' END AS status FROM ks
UNION ALL SELECT feature, 'cramers_v', value, CASE WHEN value >= 0.2 THEN 'fail' ELSE 'pass' END FROM cv
