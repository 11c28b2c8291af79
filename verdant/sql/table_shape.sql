-- Row counts of each side of the drift pair and of the whole table.
WITH pair AS (
  SELECT CASE WHEN row_number() OVER (ORDER BY collected_at ASC NULLS LAST, specimen_id, ingested_at)
                   <= floor(count(*) OVER () * 0.7::DOUBLE) THEN 'baseline' ELSE 'current' END AS side
  FROM specimens)
SELECT side, count(*)::BIGINT AS n_rows, 14 AS n_columns FROM pair GROUP BY side
UNION ALL SELECT 'all', count(*)::BIGINT, 14 FROM specimens
