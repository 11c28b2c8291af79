-- Params and headline metrics of every training run.
WITH p AS (SELECT run_id, map_from_entries(list((key, value))) AS pm FROM run_params GROUP BY run_id),
m AS (SELECT run_id, key, arg_max(value, (step, timestamp, value)) AS v FROM run_metrics GROUP BY run_id, key),
mm AS (SELECT run_id, max(v) FILTER (key = 'test_accuracy') AS ta, max(v) FILTER (key = 'f1_score') AS f1,
              count(*) FILTER (key = 'test_accuracy') AS has_ta, count(*) FILTER (key = 'f1_score') AS has_f1
       FROM m GROUP BY run_id),
t AS (SELECT r.run_id, r.experiment_id, r.status, p.pm FROM runs r JOIN p USING (run_id) WHERE p.pm['n_estimators'] IS NOT NULL)
SELECT t.run_id, experiment_id, status,
       CASE WHEN regexp_matches(pm['n_estimators'], '^[+-]?[0-9]+$') THEN TRY_CAST(pm['n_estimators'] AS INTEGER) END AS n_estimators,
       CASE WHEN regexp_matches(pm['max_depth'], '^[+-]?[0-9]+$') THEN TRY_CAST(pm['max_depth'] AS INTEGER) END AS max_depth,
       CASE WHEN regexp_matches(pm['min_samples_split'], '^[+-]?[0-9]+$') THEN TRY_CAST(pm['min_samples_split'] AS INTEGER) END AS min_samples_split,
       pm['criterion'] AS criterion,
       CASE WHEN has_ta > 0 THEN (SELECT v FROM m WHERE m.run_id = t.run_id AND key = 'test_accuracy') END AS test_accuracy,
       CASE WHEN has_f1 > 0 THEN (SELECT v FROM m WHERE m.run_id = t.run_id AND key = 'f1_score') END AS f1_score
FROM t LEFT JOIN mm USING (run_id)
