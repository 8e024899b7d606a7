WITH flares AS ${valid_flares}, posts AS ${valid_posts}, calendar AS (
    SELECT unnest(generate_series(min(post_date), max(post_date), INTERVAL 1 DAY))::DATE
        AS calendar_date
    FROM posts
)
SELECT calendar_date,
       (SELECT count(*) FROM flares WHERE flare_date = calendar_date) AS n_flares,
       (SELECT count(*) FROM flares WHERE flare_date = calendar_date AND label = 1) AS n_strong,
       (SELECT count(DISTINCT urllink) FROM posts WHERE post_date = calendar_date) AS n_posts,
       (SELECT count(*) FROM flares
        WHERE flare_date BETWEEN calendar_date - 3 AND calendar_date - 1 AND label = 1)
           AS n_strong_before
FROM calendar
