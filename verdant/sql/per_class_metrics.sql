-- Support, predictions, precision, recall and F1 per deployed model and class.
WITH s AS (SELECT DISTINCT score_id, run_id, predicted FROM scoring_log),
f AS (SELECT score_id, arg_max_null(actual, received_at) AS actual FROM feedback GROUP BY score_id),
r AS (SELECT run_id, actual, predicted FROM s JOIN f USING (score_id) WHERE actual IS NOT NULL),
classes AS (SELECT DISTINCT run_id, actual AS c FROM r UNION SELECT DISTINCT run_id, predicted FROM r),
pc AS (SELECT k.run_id, k.c, count(*) FILTER (r.actual = k.c) AS support, count(*) FILTER (r.predicted = k.c) AS np,
              count(*) FILTER (r.actual = k.c AND r.predicted = k.c) AS ok
       FROM classes k JOIN r USING (run_id) GROUP BY k.run_id, k.c),
m AS (SELECT *, CASE WHEN np > 0 THEN ok / np ELSE 0 END AS p, CASE WHEN support > 0 THEN ok / support ELSE 0 END AS rc FROM pc)
SELECT run_id, c AS class, support::BIGINT AS support, np::BIGINT AS n_predicted, p AS precision, rc AS recall,
       CASE WHEN p + rc > 0 THEN 2 * p * rc / (p + rc) ELSE 0 END AS f1
FROM m
