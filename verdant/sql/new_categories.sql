-- Category values of test rows that never occur in train rows.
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
, v AS (SELECT split, f.column_name, f.value FROM sp,
        LATERAL (VALUES ('habitat', habitat), ('station_code', station_code), ('soil_ph', soil_ph),
                        ('collector', collector)) f(column_name, value)),
newv AS (SELECT DISTINCT column_name, value FROM v WHERE split = 'test' AND value IS NOT NULL
         EXCEPT SELECT DISTINCT column_name, value FROM v WHERE split = 'train'),
c AS (SELECT column_name, (SELECT count(*) FROM newv WHERE newv.column_name = x.column_name) AS n_new,
             count(*) FILTER (split = 'test' AND (column_name, value) IN (SELECT (column_name, value) FROM newv)) AS rows_new
      FROM v x GROUP BY column_name)
SELECT column_name, n_new::BIGINT AS n_new_categories,
       rows_new / (SELECT count(*) FROM sp WHERE split = 'test') AS share_test_rows,
       CASE WHEN rows_new > 0 THEN 'fail' ELSE 'pass' END AS status
FROM c
