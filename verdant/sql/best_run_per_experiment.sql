-- Finished active run with the highest latest test accuracy per experiment.
WITH m AS (SELECT run_id, arg_max(value, (step, timestamp, value)) AS acc FROM run_metrics
           WHERE key = 'test_accuracy' GROUP BY run_id),
c AS (SELECT r.run_id, r.experiment_id, r.start_time, m.acc FROM runs r JOIN m USING (run_id)
      WHERE r.status = 3 AND r.lifecycle_stage = 'active' AND NOT isnan(m.acc))
SELECT experiment_id, arg_min(run_id, (-acc, start_time, run_id)) AS run_id, max(acc) AS test_accuracy,
       count(*)::BIGINT AS n_candidates
FROM c GROUP BY experiment_id
