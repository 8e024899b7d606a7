WITH flares AS ${strong_flares}, posts AS ${valid_posts}, cases AS (
    SELECT match_mode, unnest(range(-7, 8))::INTEGER AS offset_days
    FROM (SELECT unnest(['month_day', 'date']) AS match_mode)
), pairs AS (
    SELECT 'month_day' AS match_mode, f.day - p.day AS offset_days, row_id, line_id
    FROM flares f JOIN posts p ON f.month = p.month AND abs(f.day - p.day) <= 7
    UNION ALL
    SELECT 'date', flare_date - post_date, row_id, line_id
    FROM flares JOIN posts ON flare_date BETWEEN post_date - 7 AND post_date + 7
)
SELECT match_mode, offset_days, count(row_id) AS n_pairs,
       count(DISTINCT row_id) AS n_flares, count(DISTINCT line_id) AS n_posts
FROM cases LEFT JOIN pairs USING (match_mode, offset_days)
GROUP BY ALL
