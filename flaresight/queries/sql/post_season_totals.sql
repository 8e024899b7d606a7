SELECT year, month, count(*) AS n_lines, count(DISTINCT urllink) AS n_posts,
       avg(isvideo) AS video_share
FROM ${valid_posts}
GROUP BY CUBE (year, month)
HAVING count(*) > 0
