WITH tested AS (
    SELECT DISTINCT * FROM month_scores
    WHERE split = 'test' AND label IS NOT NULL AND prediction IS NOT NULL
), months AS (
    SELECT run_id, label AS month FROM tested UNION SELECT run_id, prediction FROM tested
)
SELECT run_id, month, count(*) FILTER (prediction = month) AS n_predicted,
       count(*) FILTER (label = month) AS n_actual,
       count(*) FILTER (label = month AND prediction = month) AS n_correct,
       n_correct / nullif(n_predicted, 0) AS month_precision,
       n_correct / nullif(n_actual, 0) AS month_recall
FROM months JOIN tested USING (run_id)
GROUP BY run_id, month
