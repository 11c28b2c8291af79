-- Data quality per normalised station code.
WITH s AS (SELECT *, upper(regexp_replace(station_code, '^\s+|\s+$', '', 'g')) AS st FROM specimens),
per AS (SELECT st, count(*) AS n_rows,
               sum((sepal_length_cm IS NULL OR isnan(sepal_length_cm))::INT + (sepal_width_cm IS NULL OR isnan(sepal_width_cm))::INT
                   + (petal_length_cm IS NULL OR isnan(petal_length_cm))::INT + (petal_width_cm IS NULL OR isnan(petal_width_cm))::INT) AS miss,
               count(*) FILTER (target IS NULL) AS n_unlabelled,
               count(*) FILTER (collected_at IS NOT NULL AND ingested_at > collected_at + INTERVAL 7 DAY) AS n_late
        FROM s GROUP BY st),
d AS (SELECT st, count(*) AS nd FROM (SELECT DISTINCT * FROM s) GROUP BY st)
SELECT per.st AS station_code, per.st IN (SELECT station_code FROM stations) AS known, n_rows::BIGINT AS n_rows,
       (n_rows - nd)::BIGINT AS n_repeated_rows, miss / (4 * n_rows) AS missing_share,
       n_unlabelled::BIGINT AS n_unlabelled, n_late::BIGINT AS n_late
FROM per JOIN d USING (st)
