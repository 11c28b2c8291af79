-- Each distinct prediction with its latest feedback.
WITH s AS (SELECT DISTINCT score_id, specimen_id, run_id, scored_at, predicted FROM scoring_log),
f AS (SELECT score_id, arg_max_null(actual, received_at) AS actual, max(received_at) AS received_at
      FROM feedback GROUP BY score_id)
SELECT s.score_id, specimen_id, run_id, scored_at, predicted, actual, received_at
FROM s LEFT JOIN f USING (score_id)
