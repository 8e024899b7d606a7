WITH grid AS (
    SELECT min_peak, unnest([7500, 15000, 30000, 60000, 120000]) AS min_total
    FROM (SELECT unnest([25, 50, 100, 200, 400]) AS min_peak)
), relabelled AS (
    SELECT min_peak, min_total, label,
           rule_no = 2 OR rule_no > 2 AND peakcpers >= min_peak AND totalpeakcnts >= min_total
               AS strong
    FROM grid LEFT JOIN ${valid_flares} ON true
)
SELECT min_peak, min_total, count(*) FILTER (strong) AS n_strong,
       count(*) FILTER (strong AND label = 0) AS n_gained,
       count(*) FILTER (NOT strong AND label = 1) AS n_lost
FROM relabelled
GROUP BY ALL
