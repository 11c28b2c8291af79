-- Missing cells (null, NaN, infinite, empty text) per side and column.
WITH pair AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY collected_at ASC NULLS LAST, specimen_id, ingested_at)
                      <= floor(count(*) OVER () * 0.7::DOUBLE) THEN 'baseline' ELSE 'current' END AS side
  FROM specimens),
m AS (SELECT side,
  specimen_id IS NULL AS m1, station_code IS NULL OR station_code = '' AS m2, collected_at IS NULL AS m3,
  ingested_at IS NULL AS m4,
  sepal_length_cm IS NULL OR isnan(sepal_length_cm) OR isinf(sepal_length_cm) AS m5,
  sepal_width_cm IS NULL OR isnan(sepal_width_cm) OR isinf(sepal_width_cm) AS m6,
  petal_length_cm IS NULL OR isnan(petal_length_cm) OR isinf(petal_length_cm) AS m7,
  petal_width_cm IS NULL OR isnan(petal_width_cm) OR isinf(petal_width_cm) AS m8,
  habitat IS NULL OR habitat = '' AS m9, soil_ph IS NULL OR soil_ph = '' AS m10,
  collector IS NULL OR collector = '' AS m11, batch_id IS NULL OR batch_id = '' AS m12,
  notes IS NULL OR notes = '' AS m13, target IS NULL AS m14 FROM pair),
r AS (SELECT side, count(*) AS rows,
             count(*) FILTER (m1 OR m2 OR m3 OR m4 OR m5 OR m6 OR m7 OR m8 OR m9 OR m10 OR m11 OR m12 OR m13 OR m14) AS rwm
      FROM m GROUP BY side),
u AS (SELECT side, f.column_name, f.miss FROM m,
      LATERAL (VALUES ('specimen_id', m1), ('station_code', m2), ('collected_at', m3), ('ingested_at', m4),
                      ('sepal_length_cm', m5), ('sepal_width_cm', m6), ('petal_length_cm', m7), ('petal_width_cm', m8),
                      ('habitat', m9), ('soil_ph', m10), ('collector', m11), ('batch_id', m12), ('notes', m13),
                      ('target', m14)) f(column_name, miss))
SELECT u.side, column_name, count(*) FILTER (miss)::BIGINT AS n_missing, count(*) FILTER (miss) / any_value(rows) AS share,
       any_value(rwm)::BIGINT AS rows_with_missing
FROM u JOIN r USING (side) GROUP BY u.side, column_name
