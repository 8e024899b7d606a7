WITH folds AS (
    SELECT run_id, candidate, fold, count(*) FILTER (prediction = label) / count(*) AS accuracy
    FROM (SELECT DISTINCT * FROM month_scores)
    WHERE split = 'validation' AND candidate IS NOT NULL AND fold IS NOT NULL
      AND label IS NOT NULL AND prediction IS NOT NULL
    GROUP BY ALL
), tied AS (
    SELECT run_id, candidate, avg(accuracy) AS mean_accuracy, count(*)::INTEGER AS n_folds,
           count(*) OVER (PARTITION BY run_id)::INTEGER AS n_candidates
    FROM folds
    GROUP BY run_id, candidate
    QUALIFY max(avg(accuracy)) OVER (PARTITION BY run_id) - avg(accuracy) <= 1e-9
)
SELECT *, count(*) OVER (PARTITION BY run_id)::INTEGER AS n_tied
FROM tied
QUALIFY candidate = min(candidate) OVER (PARTITION BY run_id)
