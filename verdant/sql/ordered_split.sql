-- First 70% of specimen rows by collection time (nulls last), specimen id and ingest time.
SELECT specimen_id, ingested_at, collected_at,
       CASE WHEN row_number() OVER (ORDER BY collected_at ASC NULLS LAST, specimen_id, ingested_at)
                 <= floor(count(*) OVER () * 0.7::DOUBLE) THEN 'baseline' ELSE 'current' END AS side
FROM specimens
