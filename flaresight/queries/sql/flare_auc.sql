WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM ${scored_flares}
    WHERE split = 'validation' AND candidate IS NOT NULL AND fold IS NOT NULL
    WINDOW by_score AS (PARTITION BY run_id, candidate, fold ORDER BY score)
)
SELECT run_id, candidate, fold,
       count(*) FILTER (label = 1) AS n_strong, count(*) FILTER (label = 0) AS n_weak,
       (sum(mean_rank * label) - n_strong * (n_strong + 1) / 2)
           / nullif(n_strong * n_weak, 0) AS auc
FROM ranked
GROUP BY run_id, candidate, fold
