-- Accuracy per model and station, region or habitat of the specimen as it was known when scored.
WITH s AS (SELECT DISTINCT score_id, specimen_id, run_id, scored_at, predicted FROM scoring_log),
f AS (SELECT score_id, arg_max_null(actual, received_at) AS actual FROM feedback GROUP BY score_id),
p AS (SELECT * FROM s JOIN f USING (score_id) WHERE actual IS NOT NULL),
v AS (SELECT * FROM specimens QUALIFY row_number() OVER (PARTITION BY specimen_id, ingested_at) = 1),
r AS (SELECT run_id, (predicted = actual)::INT AS ok, upper(trim(v.station_code, E' \t\n\r')) AS code,
       (SELECT h FROM (VALUES ('meadow'), ('forest edge'), ('riverbank'), ('roadside'), ('rocky slope'), ('wetland')) t(h)
        WHERE replace(h, ' ', '') = regexp_replace(lower(habitat), '[^\pL\pN]', '', 'g')) AS habitat
      FROM p ASOF LEFT JOIN v ON p.specimen_id = v.specimen_id AND p.scored_at >= v.ingested_at),
x AS (SELECT run_id, ok, f.segment, coalesce(f.value, 'unknown') AS value
      FROM r LEFT JOIN stations ON stations.station_code = r.code,
      LATERAL (VALUES ('station', r.code), ('region', stations.region), ('habitat', r.habitat)) f(segment, value)),
o AS (SELECT run_id, avg(ok) AS overall FROM r GROUP BY run_id)
SELECT run_id, segment, value, count(*) AS n, avg(ok) AS accuracy, avg(ok) - any_value(overall) AS gap
FROM x JOIN o USING (run_id) GROUP BY run_id, segment, value
