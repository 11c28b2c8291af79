-- Label power of each feature computed within the train side and within the test side of the split.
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
s2 AS (SELECT *, split AS g, ('0x' || substr(md5('42:fold:' || specimen_id || ':' || epoch_us(ingested_at)), 1, 13))::BIGINT % 4 AS fold FROM sp),
long AS (SELECT g, fold, target, f.feature, f.x, f.cat FROM s2, LATERAL (VALUES
    ('sepal_length_cm', sepal_length_cm, NULL), ('sepal_width_cm', sepal_width_cm, NULL),
    ('petal_length_cm', petal_length_cm, NULL), ('petal_width_cm', petal_width_cm, NULL),
    ('habitat', NULL, coalesce('=' || habitat, '<NULL>')),
    ('station_code', NULL, coalesce('=' || station_code, '<NULL>'))) f(feature, x, cat)),
rng AS (SELECT g, feature, min(x) FILTER (NOT isnan(x) AND NOT isinf(x)) AS lo,
               max(x) FILTER (NOT isnan(x) AND NOT isinf(x)) AS hi FROM long GROUP BY g, feature),
v AS (SELECT g, fold, target, feature,
             CASE WHEN cat IS NOT NULL THEN cat
                  WHEN x IS NULL OR isnan(x) THEN 'missing'
                  WHEN hi = lo THEN '0'
                  ELSE least(greatest(floor((x - lo) / (hi - lo) * 32), 0), 31)::BIGINT::VARCHAR END AS value
      FROM long JOIN rng USING (g, feature)),
cells AS (SELECT g, feature, value, fold, target, count(*) AS n FROM v GROUP BY ALL),
tv AS (SELECT g, feature, value, target, sum(n) AS t FROM cells GROUP BY ALL),
need AS (SELECT DISTINCT g, feature, value, fold FROM cells),
other AS (SELECT need.g, need.feature, need.value, need.fold, tv.target, tv.t - coalesce(c.n, 0) AS o
          FROM need JOIN tv USING (g, feature, value)
          LEFT JOIN cells c ON c.g = need.g AND c.feature = need.feature AND c.value = need.value AND c.fold = need.fold
                           AND c.target = tv.target),
maj AS (SELECT g, feature, value, fold, arg_max(target, (o, -target)) AS pred FROM other WHERE o > 0 GROUP BY ALL),
lf AS (SELECT g, feature, fold, target, sum(n) AS n FROM cells GROUP BY ALL),
la AS (SELECT g, feature, target, sum(n) AS n FROM cells GROUP BY ALL),
folds AS (SELECT DISTINCT g, feature, fold FROM cells),
fb AS (SELECT folds.g, folds.feature, folds.fold, arg_max(la.target, (la.n - coalesce(lf.n, 0), -la.target)) AS pred
       FROM folds JOIN la USING (g, feature)
       LEFT JOIN lf ON lf.g = folds.g AND lf.feature = folds.feature AND lf.fold = folds.fold AND lf.target = la.target
       WHERE la.n - coalesce(lf.n, 0) > 0 GROUP BY ALL),
p AS (SELECT c.g, c.feature, c.target AS actual, coalesce(maj.pred, fb.pred) AS predicted, c.n
      FROM cells c LEFT JOIN maj USING (g, feature, value, fold) LEFT JOIN fb USING (g, feature, fold)),
classes AS (SELECT DISTINCT g, feature, actual AS k FROM p UNION SELECT DISTINCT g, feature, predicted FROM p),
pc AS (SELECT classes.g, classes.feature, k, sum(n) FILTER (actual = k) AS support, sum(n) FILTER (predicted = k) AS np,
              sum(n) FILTER (actual = k AND predicted = k) AS ok
       FROM classes JOIN p USING (g, feature) GROUP BY ALL),
m AS (SELECT g, feature, coalesce(support, 0) AS support,
             CASE WHEN coalesce(np, 0) > 0 THEN coalesce(ok, 0) / np ELSE 0 END AS pr,
             CASE WHEN coalesce(support, 0) > 0 THEN coalesce(ok, 0) / support ELSE 0 END AS rc FROM pc),
f1 AS (SELECT g, feature, sum(CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END * support) / sum(support) AS f1
       FROM m GROUP BY g, feature),
sh AS (SELECT g, feature, n / sum(n) OVER (PARTITION BY g, feature) AS q FROM la),
naive AS (SELECT g, feature, greatest(sum(q * q), max(2 * q * q / (1 + q))) AS f0 FROM sh GROUP BY g, feature),
pw AS (SELECT g, feature, CASE WHEN f0 >= 1 THEN 0.0 ELSE greatest(0.0, (f1 - f0) / (1 - f0)) END AS power
       FROM f1 JOIN naive USING (g, feature)),
tr AS (SELECT feature, power AS train_power FROM pw WHERE g = 'train'),
te AS (SELECT feature, power AS test_power FROM pw WHERE g = 'test')
SELECT feature, train_power, test_power, train_power - test_power AS difference,
       CASE WHEN abs(train_power - test_power) >= 0.2 OR train_power >= 0.7 THEN 'fail' ELSE 'pass' END AS status
FROM tr FULL JOIN te USING (feature)
