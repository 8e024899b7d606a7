WITH once AS (
    SELECT *, year(flare_date)::INTEGER AS year
    FROM ${strong_flares}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY year(flare_date), month, flareid ORDER BY totalpeakcnts DESC, row_id)
)
SELECT year, month,
       row_number() OVER (PARTITION BY year, month ORDER BY totalpeakcnts DESC, row_id)::INTEGER
           AS flare_rank,
       row_id, flareid, flare_date, totalpeakcnts
FROM once
QUALIFY flare_rank <= 20
