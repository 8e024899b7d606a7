-- The logged predictions that have a label and a score, each once.
SELECT DISTINCT * FROM flare_scores WHERE label IN (0, 1) AND NOT isnan(score)
