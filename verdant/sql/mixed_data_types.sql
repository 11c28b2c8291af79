-- Numbers written as text against words, per text column.
WITH text AS (SELECT f.column_name, f.value FROM specimens,
  LATERAL (VALUES ('station_code', station_code), ('habitat', habitat), ('soil_ph', soil_ph), ('collector', collector),
                  ('batch_id', batch_id), ('notes', notes)) f(column_name, value)),
t AS (SELECT column_name, regexp_replace(value, '^\s+|\s+$', '', 'g') AS v FROM text WHERE value IS NOT NULL),
s AS (SELECT column_name, count(*) FILTER (v <> '') AS n,
             count(*) FILTER (v <> '' AND regexp_matches(v, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS k
      FROM t GROUP BY column_name)
SELECT column_name, n::BIGINT AS n_values, k / nullif(n, 0) AS share_numeric, 1 - k / nullif(n, 0) AS share_text,
       CASE WHEN least(k / nullif(n, 0), 1 - k / nullif(n, 0)) BETWEEN 0.01 AND 0.10 THEN 'warn' ELSE 'pass' END AS status
FROM s
