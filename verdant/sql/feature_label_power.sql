-- Label power of each feature alone: majority label of its bin or category among the other folds.
WITH s AS (
  SELECT *, ('0x' || substr(md5('42:fold:' || specimen_id || ':' || epoch_us(ingested_at)), 1, 13))::BIGINT % 4 AS fold
  FROM specimens WHERE target IS NOT NULL),
long AS (SELECT fold, target, f.feature, f.x, f.cat FROM s, LATERAL (VALUES
    ('sepal_length_cm', sepal_length_cm, NULL), ('sepal_width_cm', sepal_width_cm, NULL),
    ('petal_length_cm', petal_length_cm, NULL), ('petal_width_cm', petal_width_cm, NULL),
    ('habitat', NULL, coalesce('=' || habitat, '<NULL>')),
    ('station_code', NULL, coalesce('=' || station_code, '<NULL>'))) f(feature, x, cat)),
rng AS (SELECT feature, min(x) FILTER (NOT isnan(x) AND NOT isinf(x)) AS lo,
               max(x) FILTER (NOT isnan(x) AND NOT isinf(x)) AS hi FROM long GROUP BY feature),
v AS (SELECT fold, target, feature,
             CASE WHEN cat IS NOT NULL THEN cat
                  WHEN x IS NULL OR isnan(x) THEN 'missing'
                  WHEN hi = lo THEN '0'
                  ELSE least(greatest(floor((x - lo) / (hi - lo) * 32), 0), 31)::BIGINT::VARCHAR END AS value
      FROM long JOIN rng USING (feature)),
cells AS (SELECT feature, value, fold, target, count(*) AS n FROM v GROUP BY ALL),
tv AS (SELECT feature, value, target, sum(n) AS t FROM cells GROUP BY ALL),
need AS (SELECT DISTINCT feature, value, fold FROM cells),
other AS (SELECT need.feature, need.value, need.fold, tv.target, tv.t - coalesce(c.n, 0) AS o
          FROM need JOIN tv USING (feature, value)
          LEFT JOIN cells c ON c.feature = need.feature AND c.value = need.value AND c.fold = need.fold
                           AND c.target = tv.target),
maj AS (SELECT feature, value, fold, arg_max(target, (o, -target)) AS pred FROM other WHERE o > 0 GROUP BY ALL),
lf AS (SELECT feature, fold, target, sum(n) AS n FROM cells GROUP BY ALL),
la AS (SELECT feature, target, sum(n) AS n FROM cells GROUP BY ALL),
folds AS (SELECT DISTINCT feature, fold FROM cells),
fb AS (SELECT folds.feature, folds.fold, arg_max(la.target, (la.n - coalesce(lf.n, 0), -la.target)) AS pred
       FROM folds JOIN la USING (feature)
       LEFT JOIN lf ON lf.feature = folds.feature AND lf.fold = folds.fold AND lf.target = la.target
       WHERE la.n - coalesce(lf.n, 0) > 0 GROUP BY ALL),
p AS (SELECT c.feature, c.target AS actual, coalesce(maj.pred, fb.pred) AS predicted, c.n
      FROM cells c LEFT JOIN maj USING (feature, value, fold) LEFT JOIN fb USING (feature, fold)),
classes AS (SELECT DISTINCT feature, actual AS k FROM p UNION SELECT DISTINCT feature, predicted FROM p),
pc AS (SELECT classes.feature, k, sum(n) FILTER (actual = k) AS support, sum(n) FILTER (predicted = k) AS np,
              sum(n) FILTER (actual = k AND predicted = k) AS ok
       FROM classes JOIN p USING (feature) GROUP BY ALL),
m AS (SELECT feature, coalesce(support, 0) AS support,
             CASE WHEN coalesce(np, 0) > 0 THEN coalesce(ok, 0) / np ELSE 0 END AS pr,
             CASE WHEN coalesce(support, 0) > 0 THEN coalesce(ok, 0) / support ELSE 0 END AS rc FROM pc),
f1 AS (SELECT feature, sum(CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END * support) / sum(support) AS f1
       FROM m GROUP BY feature),
sh AS (SELECT feature, n / sum(n) OVER (PARTITION BY feature) AS q FROM la),
naive AS (SELECT feature, greatest(sum(q * q), max(2 * q * q / (1 + q))) AS f0 FROM sh GROUP BY feature)
SELECT feature, CASE WHEN f0 >= 1 THEN 0.0 ELSE greatest(0.0, (f1 - f0) / (1 - f0)) END AS power,
       CASE WHEN f0 < 1 AND greatest(0.0, (f1 - f0) / (1 - f0)) >= 0.8 THEN 'fail' ELSE 'pass' END AS status
FROM f1 JOIN naive USING (feature)
