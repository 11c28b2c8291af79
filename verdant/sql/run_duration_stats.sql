-- Run durations per experiment purpose and status.
WITH d AS (
  SELECT CASE WHEN regexp_matches(e.name, '_[0-9]{8}_[0-9]{6}$') THEN regexp_replace(e.name, '_[0-9]{8}_[0-9]{6}$', '')
              ELSE e.name END AS purpose, r.status, (r.end_time - r.start_time) / 1000.0 AS d
  FROM runs r JOIN experiments e USING (experiment_id) WHERE r.end_time IS NOT NULL)
SELECT purpose, status, count(*)::BIGINT AS n_runs, avg(d) AS mean_s, quantile_cont(d, 0.5) AS p50_s,
       quantile_cont(d, 0.9) AS p90_s, max(d) AS max_s
FROM d GROUP BY purpose, status
