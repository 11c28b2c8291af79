-- Cleaned specimens with the latest lab verdict or else the delivered label; the latest fifth is the test side.
WITH c AS (
SELECT specimen_id, upper(trim(station_code, E' \t\n\r')) AS station_code, collected_at, ingested_at,
       CASE WHEN isfinite(sepal_length_cm) AND sepal_length_cm > 0 THEN sepal_length_cm END AS sepal_length_cm,
       CASE WHEN isfinite(sepal_width_cm) AND sepal_width_cm > 0 THEN sepal_width_cm END AS sepal_width_cm,
       CASE WHEN isfinite(petal_length_cm) AND petal_length_cm > 0 THEN petal_length_cm END AS petal_length_cm,
       CASE WHEN isfinite(petal_width_cm) AND petal_width_cm > 0 THEN petal_width_cm END AS petal_width_cm,
       (SELECT h FROM (VALUES ('meadow'), ('forest edge'), ('riverbank'), ('roadside'), ('rocky slope'), ('wetland')) t(h)
        WHERE replace(h, ' ', '') = regexp_replace(lower(habitat), '[^\pL\pN]', '', 'g')) AS habitat,
       CASE WHEN regexp_full_match(trim(soil_ph, E' \t\n\r'), '[0-9]+([.,][0-9]+)?')
            THEN replace(trim(soil_ph, E' \t\n\r'), ',', '.')::DOUBLE END AS soil_ph,
       lower(trim(collector, E' \t\n\r')) AS collector, batch_id, notes, target
FROM (SELECT * FROM specimens QUALIFY row_number() OVER (PARTITION BY specimen_id ORDER BY ingested_at DESC) = 1)),
g AS (SELECT specimen_id, arg_max_null(actual, (received_at, score_id)) AS verdict
      FROM feedback JOIN (SELECT DISTINCT score_id, specimen_id FROM scoring_log) USING (score_id) GROUP BY specimen_id),
r AS (SELECT specimen_id, collected_at, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, coalesce(verdict, target) AS label,
             CASE WHEN verdict IS NULL THEN 'specimen' ELSE 'feedback' END AS label_source
      FROM c LEFT JOIN g USING (specimen_id)
      WHERE collected_at IS NOT NULL AND sepal_length_cm IS NOT NULL AND sepal_width_cm IS NOT NULL AND petal_length_cm IS NOT NULL AND petal_width_cm IS NOT NULL AND coalesce(verdict, target) IS NOT NULL),
t AS (SELECT collected_at AS first FROM r
      QUALIFY row_number() OVER (ORDER BY collected_at DESC) = ceil(count(*) OVER () / 5))
SELECT r.*, CASE WHEN collected_at >= (SELECT first FROM t) THEN 'test' ELSE 'train' END AS side FROM r
