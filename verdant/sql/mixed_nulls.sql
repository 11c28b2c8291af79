-- Spellings of missing values per column (real nulls, NaN, and null-like text as stored).
WITH f AS (
  SELECT x.column_name, x.form FROM specimens, LATERAL (VALUES
    ('specimen_id', CASE WHEN specimen_id IS NULL THEN '<NULL>' END),
    ('station_code', CASE WHEN station_code IS NULL THEN '<NULL>'
         WHEN lower(regexp_replace(station_code, '^\s+|\s+$', '', 'g')) IN ('', 'none', 'null', 'nan', 'na') THEN station_code END),
    ('collected_at', CASE WHEN collected_at IS NULL THEN '<NULL>' END),
    ('ingested_at', CASE WHEN ingested_at IS NULL THEN '<NULL>' END),
    ('sepal_length_cm', CASE WHEN sepal_length_cm IS NULL THEN '<NULL>' WHEN isnan(sepal_length_cm) THEN '<NaN>' END),
    ('sepal_width_cm', CASE WHEN sepal_width_cm IS NULL THEN '<NULL>' WHEN isnan(sepal_width_cm) THEN '<NaN>' END),
    ('petal_length_cm', CASE WHEN petal_length_cm IS NULL THEN '<NULL>' WHEN isnan(petal_length_cm) THEN '<NaN>' END),
    ('petal_width_cm', CASE WHEN petal_width_cm IS NULL THEN '<NULL>' WHEN isnan(petal_width_cm) THEN '<NaN>' END),
    ('habitat', CASE WHEN habitat IS NULL THEN '<NULL>'
         WHEN lower(regexp_replace(habitat, '^\s+|\s+$', '', 'g')) IN ('', 'none', 'null', 'nan', 'na') THEN habitat END),
    ('soil_ph', CASE WHEN soil_ph IS NULL THEN '<NULL>'
         WHEN lower(regexp_replace(soil_ph, '^\s+|\s+$', '', 'g')) IN ('', 'none', 'null', 'nan', 'na') THEN soil_ph END),
    ('collector', CASE WHEN collector IS NULL THEN '<NULL>'
         WHEN lower(regexp_replace(collector, '^\s+|\s+$', '', 'g')) IN ('', 'none', 'null', 'nan', 'na') THEN collector END),
    ('batch_id', CASE WHEN batch_id IS NULL THEN '<NULL>'
         WHEN lower(regexp_replace(batch_id, '^\s+|\s+$', '', 'g')) IN ('', 'none', 'null', 'nan', 'na') THEN batch_id END),
    ('notes', CASE WHEN notes IS NULL THEN '<NULL>'
         WHEN lower(regexp_replace(notes, '^\s+|\s+$', '', 'g')) IN ('', 'none', 'null', 'nan', 'na') THEN notes END),
    ('target', CASE WHEN target IS NULL THEN '<NULL>' END)) x(column_name, form)
  WHERE x.form IS NOT NULL),
c AS (SELECT column_name, form, count(*) AS n FROM f GROUP BY ALL)
SELECT column_name, form AS null_form, n::BIGINT AS n, (count(*) OVER (PARTITION BY column_name))::BIGINT AS n_forms,
       CASE WHEN count(*) OVER (PARTITION BY column_name) > 1 THEN 'fail' ELSE 'pass' END AS status
FROM c
