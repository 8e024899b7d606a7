WITH days AS (SELECT post_date, count(*) AS n FROM ${valid_posts} GROUP BY ALL), around AS (
    SELECT *,
           (SELECT sum(n) FROM days WHERE post_date BETWEEN flare_date - 3 AND flare_date - 1)
               AS n_before,
           (SELECT sum(n) FROM days WHERE post_date BETWEEN flare_date + 1 AND flare_date + 3)
               AS n_after
    FROM ${valid_flares}
    WHERE flare_date BETWEEN (SELECT min(post_date) FROM days) AND (SELECT max(post_date) FROM days)
)
SELECT lpeakenergy, hpeakenergy, label, count(*) AS n_flares,
       avg(coalesce(n_before, 0)) AS mean_before, avg(coalesce(n_after, 0)) AS mean_after
FROM around
GROUP BY ALL
