-- The latest delivery of each specimen with uniform codes and habitats, numeric soil readings and real nulls.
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
FROM (SELECT * FROM specimens QUALIFY row_number() OVER (PARTITION BY specimen_id ORDER BY ingested_at DESC) = 1)
