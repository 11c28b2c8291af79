-- Failure share per check and month of evaluation.
SELECT suite, check_name, date_trunc('month', evaluated_at)::DATE AS month, count(*)::BIGINT AS n_outcomes,
       count(*) FILTER (priority = 1)::BIGINT AS n_failed, count(*) FILTER (priority = 2)::BIGINT AS n_warned,
       count(*) FILTER (priority = 1) / count(*) AS failure_share, count(DISTINCT run_id)::BIGINT AS n_runs
FROM (SELECT DISTINCT * FROM check_log) GROUP BY ALL
