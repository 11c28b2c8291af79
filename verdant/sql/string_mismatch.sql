-- Base forms (lower case, letters and digits only) written in several raw spellings.
WITH v AS (SELECT f.column_name, f.value FROM specimens,
  LATERAL (VALUES ('station_code', station_code), ('habitat', habitat), ('soil_ph', soil_ph),
                  ('collector', collector)) f(column_name, value) WHERE f.value IS NOT NULL),
b AS (SELECT column_name, value, regexp_replace(lower(value), '[^\pL\pN]', '', 'g') AS base_form FROM v)
SELECT column_name, base_form, count(DISTINCT value)::BIGINT AS n_variants, count(*)::BIGINT AS n_rows, 'warn' AS status
FROM b WHERE base_form <> '' GROUP BY column_name, base_form HAVING count(DISTINCT value) >= 2
