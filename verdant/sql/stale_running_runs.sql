-- Runs still marked running more than a day before the latest run start.
SELECT run_id, experiment_id, user_id, make_timestamp(start_time * 1000) AS start_at,
       ((SELECT max(start_time) FROM runs) - start_time) / 3600000.0 AS age_hours
FROM runs WHERE status = 1 AND start_time < (SELECT max(start_time) FROM runs) - 86400000
