-- Count, missing, distinct, mode and new or unused values per side and category column.
WITH pair AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY collected_at ASC NULLS LAST, specimen_id, ingested_at)
                      <= floor(count(*) OVER () * 0.7::DOUBLE) THEN 'baseline' ELSE 'current' END AS side
  FROM specimens),
cats AS (
  SELECT side, f.column_name, f.value FROM pair,
  LATERAL (VALUES ('habitat', habitat), ('station_code', station_code), ('soil_ph', soil_ph),
                  ('collector', collector), ('target', target::VARCHAR)) f(column_name, value)),
vc AS (SELECT side, column_name, value, count(*) AS n FROM cats GROUP BY ALL),
per AS (SELECT side, column_name, sum(n) FILTER (value IS NOT NULL) AS cnt, sum(n) FILTER (value IS NULL) AS miss,
               count(*) FILTER (value IS NOT NULL) AS nd,
               arg_min(value, (-n, value)) FILTER (value IS NOT NULL) AS mode,
               max(n) FILTER (value IS NOT NULL) AS top FROM vc GROUP BY ALL),
w AS (SELECT column_name, value, bool_or(side = 'baseline') AS inb, bool_or(side = 'current') AS inc
      FROM vc WHERE value IS NOT NULL GROUP BY ALL),
nov AS (SELECT column_name, count(*) FILTER (inc AND NOT inb) AS nnew, count(*) FILTER (inb AND NOT inc) AS nun
        FROM w GROUP BY column_name)
SELECT side, column_name, coalesce(cnt, 0)::BIGINT AS count, coalesce(miss, 0)::BIGINT AS n_missing,
       nd::BIGINT AS n_distinct, mode, top / cnt AS mode_share,
       CASE WHEN side = 'current' THEN coalesce(nnew, 0) END::BIGINT AS n_new,
       CASE WHEN side = 'current' THEN coalesce(nun, 0) END::BIGINT AS n_unused
FROM per LEFT JOIN nov USING (column_name)
