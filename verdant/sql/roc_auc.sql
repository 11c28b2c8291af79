-- Share of pairs of a row of the class and another row in which the former has the higher probability.
WITH s AS (SELECT DISTINCT score_id, run_id, probabilities FROM scoring_log),
f AS (SELECT score_id, arg_max_null(actual, received_at) AS actual FROM feedback GROUP BY score_id),
r AS (SELECT run_id, c.class_label::INT AS class_label, actual = c.class_label AS pos, probabilities[c.class_label + 1] AS score
      FROM s JOIN f USING (score_id), (VALUES (0), (1), (2)) c(class_label) WHERE actual IS NOT NULL),
k AS (SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY run_id, class_label, score) - 1) / 2 AS place
      FROM r WHERE score IS NOT NULL AND NOT isnan(score) WINDOW w AS (PARTITION BY run_id, class_label ORDER BY score)),
a AS (SELECT run_id, class_label, count(*) FILTER (pos) AS n_positive, count(*) FILTER (NOT pos) AS n_negative,
             sum(place) FILTER (pos) AS places FROM k GROUP BY run_id, class_label)
SELECT run_id, class_label, n_positive, n_negative,
       CASE WHEN n_positive > 0 AND n_negative > 0
            THEN (places - n_positive * (n_positive + 1) / 2) / (n_positive::DOUBLE * n_negative) END AS auc FROM a
