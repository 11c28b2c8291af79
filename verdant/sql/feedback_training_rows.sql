-- Labelled predictions with the specimen's measurements as they were known when scored.
WITH s AS (SELECT DISTINCT score_id, specimen_id, run_id, scored_at, predicted FROM scoring_log),
f AS (SELECT score_id, arg_max_null(actual, received_at) AS actual FROM feedback GROUP BY score_id),
p AS (SELECT * FROM s JOIN f USING (score_id) WHERE actual IS NOT NULL),
v AS (SELECT * FROM specimens QUALIFY row_number() OVER (PARTITION BY specimen_id, ingested_at) = 1)
SELECT score_id, run_id, p.specimen_id, scored_at, v.ingested_at, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, actual
FROM p ASOF LEFT JOIN v ON p.specimen_id = v.specimen_id AND p.scored_at >= v.ingested_at
