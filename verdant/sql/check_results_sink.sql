-- Check outcomes stored once per result id.
SELECT DISTINCT result_id, run_id, suite, check_name, subject, priority, value, evaluated_at FROM check_log
