-- Share of repeated rows over all columns.
WITH g AS (SELECT count(*) AS c FROM specimens GROUP BY specimen_id, station_code, collected_at, ingested_at, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, habitat, soil_ph, collector, batch_id, notes, target)
SELECT sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct_rows, 1 - count(*) / sum(c) AS duplicate_share,
       max(c)::BIGINT AS most_repeated,
       CASE WHEN 1 - count(*) / sum(c) > 0.05 THEN 'warn' ELSE 'pass' END AS status
FROM g
