-- Labelled predictions per model, true class and predicted class.
WITH s AS (SELECT DISTINCT score_id, run_id, predicted FROM scoring_log),
f AS (SELECT score_id, arg_max_null(actual, received_at) AS actual FROM feedback GROUP BY score_id)
SELECT run_id, actual, predicted, count(*)::BIGINT AS n
FROM s JOIN f USING (score_id) WHERE actual IS NOT NULL GROUP BY run_id, actual, predicted
