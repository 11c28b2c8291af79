-- Daily accuracy per model, each prediction labelled by its latest feedback within 30 days of scoring.
WITH p AS (SELECT DISTINCT score_id, run_id, scored_at, predicted FROM scoring_log),
f AS (SELECT DISTINCT score_id, actual, received_at FROM feedback),
q AS (SELECT p.score_id, arg_max_null(f.actual, f.received_at) AS actual
      FROM p JOIN f ON f.score_id = p.score_id AND f.received_at <= p.scored_at + INTERVAL 30 DAY GROUP BY p.score_id),
l AS (SELECT p.*, q.actual FROM p LEFT JOIN q USING (score_id))
SELECT run_id, (scored_at AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS n_scored,
       count(actual)::BIGINT AS n_labelled, count(*) FILTER (actual = predicted)::BIGINT AS n_correct,
       count(*) FILTER (actual = predicted) / nullif(count(actual), 0) AS accuracy
FROM l GROUP BY ALL
