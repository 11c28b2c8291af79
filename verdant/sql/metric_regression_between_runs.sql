-- Test-accuracy change of each finished run against the previous finished run of its experiment.
WITH m AS (SELECT run_id, arg_max(value, (step, timestamp, value)) AS acc FROM run_metrics
           WHERE key = 'test_accuracy' GROUP BY run_id),
c AS (SELECT r.experiment_id, r.run_id, r.start_time, m.acc FROM runs r JOIN m USING (run_id)
      WHERE r.status = 3 AND r.lifecycle_stage = 'active' AND NOT isnan(m.acc)),
l AS (SELECT *, lag(run_id) OVER w AS prev_run, lag(acc) OVER w AS prev_acc FROM c
      WINDOW w AS (PARTITION BY experiment_id ORDER BY start_time, run_id))
SELECT experiment_id, run_id, prev_run AS previous_run_id, acc AS test_accuracy, prev_acc AS previous_test_accuracy,
       acc - prev_acc AS delta, acc - prev_acc < -0.02 AS regressed
FROM l WHERE prev_run IS NOT NULL
