-- Share of distinct predictions with any feedback within 7, 14 and 30 days, per model and week.
WITH s AS (SELECT DISTINCT score_id, run_id, scored_at FROM scoring_log),
c AS (SELECT s.*, (SELECT min(received_at) FROM feedback f WHERE f.score_id = s.score_id) AS first FROM s)
SELECT run_id, date_trunc('week', scored_at)::DATE AS week, count(*) AS n_scored,
       count(*) FILTER (first <= scored_at + INTERVAL 168 HOURS) / count(*) AS share_7d,
       count(*) FILTER (first <= scored_at + INTERVAL 336 HOURS) / count(*) AS share_14d,
       count(*) FILTER (first <= scored_at + INTERVAL 720 HOURS) / count(*) AS share_30d
FROM c GROUP BY ALL
