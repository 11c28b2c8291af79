-- Share of text values made only of symbols (no letter or digit, at least one non-space character).
WITH text AS (SELECT f.column_name, f.value FROM specimens,
  LATERAL (VALUES ('station_code', station_code), ('habitat', habitat), ('soil_ph', soil_ph), ('collector', collector),
                  ('batch_id', batch_id), ('notes', notes)) f(column_name, value)),
s AS (SELECT column_name, count(value) AS n,
             count(*) FILTER (regexp_matches(value, '\S') AND NOT regexp_matches(value, '[\pL\pN]')) AS k
      FROM text GROUP BY column_name)
SELECT column_name, k::BIGINT AS n_special, k / nullif(n, 0) AS share,
       CASE WHEN k / nullif(n, 0) > 0.001 THEN 'warn' ELSE 'pass' END AS status
FROM s
