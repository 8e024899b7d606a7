SELECT run_id, split, count(*) AS n,
       count(*) FILTER (prediction = 1 AND label = 0) AS n_false_strong,
       count(*) FILTER (prediction = 0 AND label = 1) AS n_false_weak,
       count(*) FILTER (prediction = label) / count(*) AS accuracy,
       sqrt(avg((prediction - label) ** 2)) AS rmse
FROM (SELECT DISTINCT * FROM flare_scores)
WHERE split IN ('train', 'test') AND label IN (0, 1) AND prediction IN (0, 1)
GROUP BY ALL
