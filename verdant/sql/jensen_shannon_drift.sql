-- Jensen-Shannon distance of baseline and current category shares.
WITH pair AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY collected_at ASC NULLS LAST, specimen_id, ingested_at)
                      <= floor(count(*) OVER () * 0.7::DOUBLE) THEN 'baseline' ELSE 'current' END AS side
  FROM specimens),
cats AS (
  SELECT side, f.column_name, f.value FROM pair,
  LATERAL (VALUES ('habitat', habitat), ('station_code', station_code), ('target', target::VARCHAR)) f(column_name, value)
  WHERE f.value IS NOT NULL),
c AS (SELECT column_name, value, count(*) FILTER (side = 'baseline') AS nb, count(*) FILTER (side = 'current') AS nc
      FROM cats GROUP BY ALL),
t AS (SELECT column_name, sum(nb) AS bn, sum(nc) AS cn FROM c GROUP BY column_name),
s AS (SELECT column_name, nb / bn AS p, nc / cn AS q FROM c JOIN t USING (column_name) WHERE bn > 0 AND cn > 0),
kl AS (SELECT column_name,
              sum(CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END) AS kp,
              sum(CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END) AS kq FROM s GROUP BY column_name)
SELECT column_name, sqrt(greatest((kp + kq) / 2, 0)) AS distance, sqrt(greatest((kp + kq) / 2, 0)) >= 0.1 AS drifted
FROM kl
