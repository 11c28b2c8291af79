-- Rows of run-keyed tables whose run is missing from the run table.
WITH t AS (
  SELECT 'run_params' AS table_name, run_id FROM run_params UNION ALL
  SELECT 'run_metrics', run_id FROM run_metrics UNION ALL
  SELECT 'run_tags', run_id FROM run_tags UNION ALL
  SELECT 'check_log', run_id FROM check_log UNION ALL
  SELECT 'scoring_log', run_id FROM scoring_log)
SELECT table_name, count(*)::BIGINT AS n_rows,
       count(*) FILTER (run_id NOT IN (SELECT run_id FROM runs))::BIGINT AS n_orphaned,
       count(DISTINCT run_id) FILTER (run_id NOT IN (SELECT run_id FROM runs))::BIGINT AS n_orphan_runs
FROM t GROUP BY table_name
