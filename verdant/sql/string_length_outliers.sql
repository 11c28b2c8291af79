-- Text values far outside the 3rd to 97th percentile length span of their column.
WITH text AS (SELECT f.column_name, f.value FROM specimens,
  LATERAL (VALUES ('station_code', station_code), ('habitat', habitat), ('soil_ph', soil_ph), ('collector', collector),
                  ('batch_id', batch_id), ('notes', notes)) f(column_name, value)),
l AS (SELECT column_name, length(value)::DOUBLE AS len FROM text WHERE value IS NOT NULL),
q AS (SELECT column_name, quantile_cont(len, 0.03) AS p03, quantile_cont(len, 0.97) AS p97 FROM l GROUP BY column_name)
SELECT q.column_name, p03, p97,
       count(*) FILTER (len < p03 - 4 * (p97 - p03) OR len > p97 + 4 * (p97 - p03))::BIGINT AS n_outliers,
       CASE WHEN count(*) FILTER (len < p03 - 4 * (p97 - p03) OR len > p97 + 4 * (p97 - p03)) > 0 THEN 'warn' ELSE 'pass' END AS status
FROM q JOIN l USING (column_name) GROUP BY q.column_name, p03, p97
