-- Test rows equal to some train row in every feature and the label.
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
sp AS (SELECT r.*, CASE WHEN rn <= quota THEN 'test' ELSE 'train' END AS split FROM r JOIN q USING (target))
, tr AS (SELECT DISTINCT sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, habitat, soil_ph,
                station_code, collector, target FROM sp WHERE split = 'train'),
te AS (SELECT * FROM sp WHERE split = 'test'),
hit AS (SELECT count(*) AS n FROM te WHERE EXISTS (
  SELECT 1 FROM tr WHERE tr.sepal_length_cm IS NOT DISTINCT FROM te.sepal_length_cm
    AND tr.sepal_width_cm IS NOT DISTINCT FROM te.sepal_width_cm
    AND tr.petal_length_cm IS NOT DISTINCT FROM te.petal_length_cm
    AND tr.petal_width_cm IS NOT DISTINCT FROM te.petal_width_cm
    AND tr.habitat IS NOT DISTINCT FROM te.habitat AND tr.soil_ph IS NOT DISTINCT FROM te.soil_ph
    AND tr.station_code IS NOT DISTINCT FROM te.station_code AND tr.collector IS NOT DISTINCT FROM te.collector
    AND tr.target IS NOT DISTINCT FROM te.target))
SELECT (SELECT count(*) FROM te)::BIGINT AS n_test, (SELECT n FROM hit)::BIGINT AS n_mixed,
       (SELECT n FROM hit) / nullif((SELECT count(*) FROM te), 0) AS share,
       CASE WHEN (SELECT n FROM hit) / nullif((SELECT count(*) FROM te), 0) > 0.05 THEN 'fail' ELSE 'pass' END AS status
