SELECT row_id, totalpeakcnts AS ftpcs, dursec AS fdur, peakcpers AS fpeakcountps,
       lpeakenergy AS flenergy, hpeakenergy AS fhenergy, f.month AS imonth,
       count(*) AS n_posts, count(*) FILTER (isvideo = 1) AS n_videos
FROM ${strong_flares} f JOIN ${valid_posts} p ON f.month = p.month AND f.day = p.day + 2
GROUP BY ALL
