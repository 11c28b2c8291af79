-- Mean shift per measurement, split into changed shares of groups and changed means within them.
WITH o AS (SELECT *, CASE WHEN row_number() OVER (ORDER BY collected_at ASC NULLS LAST, specimen_id, ingested_at)
                 <= floor(count(*) OVER () * 0.7::DOUBLE) THEN 'baseline' ELSE 'current' END AS side FROM specimens),
x AS (SELECT side, m.feature, g.grouping, g.value AS grp, m.x FROM o,
      LATERAL (VALUES ('sepal_length_cm', sepal_length_cm), ('sepal_width_cm', sepal_width_cm), ('petal_length_cm', petal_length_cm), ('petal_width_cm', petal_width_cm)) m(feature, x),
      LATERAL (VALUES ('target', target::VARCHAR), ('station_code', upper(trim(station_code, E' \t\n\r')))) g(grouping, value)
      WHERE isfinite(m.x)),
t AS (SELECT feature, grouping, count(*) FILTER (side = 'baseline') AS nb, count(*) FILTER (side = 'current') AS nc,
             avg(x) FILTER (side = 'current') - avg(x) FILTER (side = 'baseline') AS mean_change FROM x GROUP BY ALL),
g AS (SELECT feature, grouping, grp, count(*) FILTER (side = 'baseline') AS b, count(*) FILTER (side = 'current') AS c,
             avg(x) FILTER (side = 'baseline') AS mb, avg(x) FILTER (side = 'current') AS mc FROM x GROUP BY ALL)
SELECT feature, grouping, any_value(mean_change) AS mean_change,
       sum((c / nc - b / nb) * (coalesce(mb, mc) + coalesce(mc, mb)) / 2) AS mix_effect,
       sum((coalesce(mc, mb) - coalesce(mb, mc)) * (b / nb + c / nc) / 2) AS within_effect
FROM g JOIN t USING (feature, grouping) GROUP BY feature, grouping
