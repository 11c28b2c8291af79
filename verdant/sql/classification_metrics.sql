-- Accuracy and support-weighted precision, recall and F1 per deployed model.
WITH s AS (SELECT DISTINCT score_id, run_id, predicted FROM scoring_log),
f AS (SELECT score_id, arg_max_null(actual, received_at) AS actual FROM feedback GROUP BY score_id),
r AS (SELECT run_id, actual, predicted FROM s JOIN f USING (score_id) WHERE actual IS NOT NULL),
classes AS (SELECT DISTINCT run_id, actual AS c FROM r UNION SELECT DISTINCT run_id, predicted FROM r),
pc AS (
  SELECT k.run_id, k.c,
         count(*) FILTER (r.actual = k.c) AS support,
         count(*) FILTER (r.predicted = k.c) AS n_pred,
         count(*) FILTER (r.actual = k.c AND r.predicted = k.c) AS correct
  FROM classes k JOIN r USING (run_id) GROUP BY k.run_id, k.c),
m AS (
  SELECT *, CASE WHEN n_pred > 0 THEN correct / n_pred ELSE 0 END AS p,
            CASE WHEN support > 0 THEN correct / support ELSE 0 END AS rc FROM pc)
SELECT run_id, sum(support)::BIGINT AS n, sum(correct) / sum(support) AS accuracy,
       sum(p * support) / sum(support) AS precision, sum(rc * support) / sum(support) AS recall,
       sum(CASE WHEN p + rc > 0 THEN 2 * p * rc / (p + rc) ELSE 0 END * support) / sum(support) AS f1
FROM m GROUP BY run_id
