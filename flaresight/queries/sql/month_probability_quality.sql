WITH tested AS (
    SELECT DISTINCT *, list_max(probabilities) AS confidence
    FROM month_scores
    WHERE split = 'test' AND label BETWEEN 1 AND 12 AND len(probabilities) = 12
      AND len(list_filter(probabilities, lambda p: p BETWEEN 0 AND 1)) = 12
)
SELECT run_id, least(floor(10 * confidence), 9)::INTEGER AS bin_no, count(*) AS n,
       avg(confidence) AS mean_confidence,
       count(*) FILTER (list_position(probabilities, confidence) = label) / count(*) AS hit_rate,
       avg(-ln(greatest(probabilities[label], 1e-15))) AS log_loss
FROM tested
GROUP BY ALL
