-- Test rows sharing an exact collection time with a train row.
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
, t AS (SELECT * FROM sp WHERE collected_at IS NOT NULL)
SELECT count(*)::BIGINT AS n_test,
       count(*) FILTER (collected_at IN (SELECT collected_at FROM t WHERE split = 'train'))::BIGINT AS n_shared,
       count(*) FILTER (collected_at IN (SELECT collected_at FROM t WHERE split = 'train')) / nullif(count(*), 0) AS share,
       CASE WHEN count(*) FILTER (collected_at IN (SELECT collected_at FROM t WHERE split = 'train')) > 0
            THEN 'fail' ELSE 'pass' END AS status
FROM t WHERE split = 'test'
