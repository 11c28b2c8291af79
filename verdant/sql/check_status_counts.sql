-- Passed, warning, failed and skipped outcomes per run and suite.
SELECT run_id, suite,
       count(*) FILTER (priority IS NOT NULL AND priority NOT IN (1, 2))::BIGINT AS passed,
       count(*) FILTER (priority = 2)::BIGINT AS warnings,
       count(*) FILTER (priority = 1)::BIGINT AS failed,
       count(*) FILTER (priority IS NULL)::BIGINT AS skipped
FROM (SELECT DISTINCT * FROM check_log) GROUP BY run_id, suite
