-- Failures per data-check run and the resulting grade.
SELECT run_id, count(*) FILTER (priority = 1)::BIGINT AS n_failed,
       CASE WHEN count(*) FILTER (priority = 1) = 0 THEN 'excellent'
            WHEN count(*) FILTER (priority = 1) <= 2 THEN 'good' ELSE 'needs improvement' END AS grade
FROM (SELECT DISTINCT * FROM check_log) GROUP BY run_id
