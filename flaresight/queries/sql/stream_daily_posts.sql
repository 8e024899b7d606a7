SELECT post_date, count(*) AS n_lines, count(DISTINCT urllink) AS n_posts,
       count(*) FILTER (make_timestamp(epoch_us(scraped_at))::DATE > post_date + 7) AS n_late
FROM ${valid_posts}
WHERE post_date IS NOT NULL
GROUP BY post_date
