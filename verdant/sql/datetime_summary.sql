-- Count, missing, distinct, mode, first and last of the time columns per side.
WITH pair AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY collected_at ASC NULLS LAST, specimen_id, ingested_at)
                      <= floor(count(*) OVER () * 0.7::DOUBLE) THEN 'baseline' ELSE 'current' END AS side
  FROM specimens),
raw AS (SELECT side, f.column_name, f.value FROM pair,
        LATERAL (VALUES ('collected_at', collected_at), ('ingested_at', ingested_at)) f(column_name, value)),
vc AS (SELECT side, column_name, value, count(*) AS n FROM raw GROUP BY ALL)
SELECT side, column_name, coalesce(sum(n) FILTER (value IS NOT NULL), 0)::BIGINT AS count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_missing,
       count(*) FILTER (value IS NOT NULL)::BIGINT AS n_distinct,
       arg_min(value, (-n, value)) FILTER (value IS NOT NULL) AS mode,
       min(value) AS first, max(value) AS last
FROM vc GROUP BY side, column_name
