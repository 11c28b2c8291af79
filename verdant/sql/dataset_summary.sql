-- Rows, column kinds, missing cells, repeated rows and empty, constant, near-constant and duplicate columns per side.
WITH pair AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY collected_at ASC NULLS LAST, specimen_id, ingested_at)
                      <= floor(count(*) OVER () * 0.7::DOUBLE) THEN 'baseline' ELSE 'current' END AS side
  FROM specimens),
base AS (SELECT side, count(*) AS n_rows, count(*) FILTER (specimen_id IS NULL) + count(*) FILTER (station_code IS NULL OR station_code = '') + count(*) FILTER (collected_at IS NULL) + count(*) FILTER (ingested_at IS NULL) + count(*) FILTER (sepal_length_cm IS NULL OR isnan(sepal_length_cm) OR isinf(sepal_length_cm)) + count(*) FILTER (sepal_width_cm IS NULL OR isnan(sepal_width_cm) OR isinf(sepal_width_cm)) + count(*) FILTER (petal_length_cm IS NULL OR isnan(petal_length_cm) OR isinf(petal_length_cm)) + count(*) FILTER (petal_width_cm IS NULL OR isnan(petal_width_cm) OR isinf(petal_width_cm)) + count(*) FILTER (habitat IS NULL OR habitat = '') + count(*) FILTER (soil_ph IS NULL OR soil_ph = '') + count(*) FILTER (collector IS NULL OR collector = '') + count(*) FILTER (batch_id IS NULL OR batch_id = '') + count(*) FILTER (notes IS NULL OR notes = '') + count(*) FILTER (target IS NULL) AS n_missing_cells,
                (bool_and(ingested_at IS NOT DISTINCT FROM collected_at))::INT + (bool_and(sepal_width_cm IS NOT DISTINCT FROM sepal_length_cm))::INT + (bool_and(petal_length_cm IS NOT DISTINCT FROM sepal_length_cm) OR bool_and(petal_length_cm IS NOT DISTINCT FROM sepal_width_cm))::INT + (bool_and(petal_width_cm IS NOT DISTINCT FROM sepal_length_cm) OR bool_and(petal_width_cm IS NOT DISTINCT FROM sepal_width_cm) OR bool_and(petal_width_cm IS NOT DISTINCT FROM petal_length_cm))::INT + (bool_and(habitat IS NOT DISTINCT FROM station_code))::INT + (bool_and(soil_ph IS NOT DISTINCT FROM station_code) OR bool_and(soil_ph IS NOT DISTINCT FROM habitat))::INT + (bool_and(collector IS NOT DISTINCT FROM station_code) OR bool_and(collector IS NOT DISTINCT FROM habitat) OR bool_and(collector IS NOT DISTINCT FROM soil_ph))::INT + (bool_and(batch_id IS NOT DISTINCT FROM station_code) OR bool_and(batch_id IS NOT DISTINCT FROM habitat) OR bool_and(batch_id IS NOT DISTINCT FROM soil_ph) OR bool_and(batch_id IS NOT DISTINCT FROM collector))::INT + (bool_and(notes IS NOT DISTINCT FROM station_code) OR bool_and(notes IS NOT DISTINCT FROM habitat) OR bool_and(notes IS NOT DISTINCT FROM soil_ph) OR bool_and(notes IS NOT DISTINCT FROM collector) OR bool_and(notes IS NOT DISTINCT FROM batch_id))::INT AS n_dup_cols
         FROM pair GROUP BY side),
d AS (SELECT side, count(*) AS nd FROM (SELECT DISTINCT * FROM pair) GROUP BY side),
cells AS (SELECT side, f.column_name, f.value, f.missing FROM pair, LATERAL (VALUES
    ('specimen_id', CASE WHEN NOT (specimen_id IS NULL) THEN specimen_id::VARCHAR END, (specimen_id IS NULL)),
    ('station_code', CASE WHEN NOT (station_code IS NULL OR station_code = '') THEN station_code::VARCHAR END, (station_code IS NULL OR station_code = '')),
    ('collected_at', CASE WHEN NOT (collected_at IS NULL) THEN collected_at::VARCHAR END, (collected_at IS NULL)),
    ('ingested_at', CASE WHEN NOT (ingested_at IS NULL) THEN ingested_at::VARCHAR END, (ingested_at IS NULL)),
    ('sepal_length_cm', CASE WHEN NOT (sepal_length_cm IS NULL OR isnan(sepal_length_cm) OR isinf(sepal_length_cm)) THEN sepal_length_cm::VARCHAR END, (sepal_length_cm IS NULL OR isnan(sepal_length_cm) OR isinf(sepal_length_cm))),
    ('sepal_width_cm', CASE WHEN NOT (sepal_width_cm IS NULL OR isnan(sepal_width_cm) OR isinf(sepal_width_cm)) THEN sepal_width_cm::VARCHAR END, (sepal_width_cm IS NULL OR isnan(sepal_width_cm) OR isinf(sepal_width_cm))),
    ('petal_length_cm', CASE WHEN NOT (petal_length_cm IS NULL OR isnan(petal_length_cm) OR isinf(petal_length_cm)) THEN petal_length_cm::VARCHAR END, (petal_length_cm IS NULL OR isnan(petal_length_cm) OR isinf(petal_length_cm))),
    ('petal_width_cm', CASE WHEN NOT (petal_width_cm IS NULL OR isnan(petal_width_cm) OR isinf(petal_width_cm)) THEN petal_width_cm::VARCHAR END, (petal_width_cm IS NULL OR isnan(petal_width_cm) OR isinf(petal_width_cm))),
    ('habitat', CASE WHEN NOT (habitat IS NULL OR habitat = '') THEN habitat::VARCHAR END, (habitat IS NULL OR habitat = '')),
    ('soil_ph', CASE WHEN NOT (soil_ph IS NULL OR soil_ph = '') THEN soil_ph::VARCHAR END, (soil_ph IS NULL OR soil_ph = '')),
    ('collector', CASE WHEN NOT (collector IS NULL OR collector = '') THEN collector::VARCHAR END, (collector IS NULL OR collector = '')),
    ('batch_id', CASE WHEN NOT (batch_id IS NULL OR batch_id = '') THEN batch_id::VARCHAR END, (batch_id IS NULL OR batch_id = '')),
    ('notes', CASE WHEN NOT (notes IS NULL OR notes = '') THEN notes::VARCHAR END, (notes IS NULL OR notes = '')),
    ('target', CASE WHEN NOT (target IS NULL) THEN target::VARCHAR END, (target IS NULL))) f(column_name, value, missing)),
per AS (SELECT side, column_name, count(*) FILTER (NOT missing) AS present, count(DISTINCT value) AS k
        FROM cells GROUP BY ALL),
top AS (SELECT side, column_name, max(n) AS top FROM
          (SELECT side, column_name, value, count(*) AS n FROM cells WHERE NOT missing GROUP BY ALL) GROUP BY ALL),
flags AS (SELECT side, count(*) FILTER (present = 0) AS n_empty, count(*) FILTER (k = 1) AS n_const,
                 count(*) FILTER (present > 0 AND top >= 0.95 * present) AS n_almost
          FROM per LEFT JOIN top USING (side, column_name) GROUP BY side)
SELECT side, n_rows::BIGINT AS n_rows, 14 AS n_columns, 4 AS n_numeric, 6 AS n_categorical,
       n_missing_cells::BIGINT AS n_missing_cells, (n_rows - nd)::BIGINT AS n_duplicate_rows,
       n_empty::INTEGER AS n_empty_columns, n_const::INTEGER AS n_constant_columns,
       n_almost::INTEGER AS n_almost_constant_columns, n_dup_cols::INTEGER AS n_duplicate_columns
FROM base JOIN d USING (side) JOIN flags USING (side)
