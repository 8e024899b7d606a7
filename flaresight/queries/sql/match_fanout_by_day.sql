WITH f AS (SELECT month, day AS flare_day, count(*) AS n FROM ${strong_flares} GROUP BY ALL),
     p AS (SELECT month, day + 2 AS flare_day, count(*) AS n FROM ${valid_posts} GROUP BY ALL)
SELECT month, flare_day, coalesce(f.n, 0) AS n_flares, coalesce(p.n, 0) AS n_posts,
       n_flares * n_posts AS n_pairs, n_pairs / sum(f.n * p.n) OVER () AS pair_share
FROM f FULL JOIN p USING (month, flare_day)
