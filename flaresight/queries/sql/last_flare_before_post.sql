WITH largest AS (
    SELECT * FROM ${strong_flares}
    QUALIFY 1 = row_number() OVER (PARTITION BY flare_date ORDER BY totalpeakcnts DESC, row_id)
)
SELECT line_id, post_date, row_id, flareid, flare_date,
       (post_date - flare_date)::INTEGER AS days_between
FROM ${valid_posts} ASOF LEFT JOIN largest ON post_date > flare_date
WHERE post_date IS NOT NULL
