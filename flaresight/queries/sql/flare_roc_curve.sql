SELECT DISTINCT run_id, dense_rank() OVER downward AS point_no, score AS threshold,
       sum(label) OVER downward::BIGINT AS n_true, sum(1 - label) OVER downward::BIGINT AS n_false,
       n_true / nullif(sum(label) OVER run, 0) AS true_rate,
       n_false / nullif(sum(1 - label) OVER run, 0) AS false_rate
FROM ${scored_flares}
WHERE split = 'test'
WINDOW run AS (PARTITION BY run_id), downward AS (PARTITION BY run_id ORDER BY score DESC)
