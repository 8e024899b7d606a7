SELECT DISTINCT flareid, flare_date, line_id, post_date, urllink
FROM ${strong_reviews}
JOIN ${date_flares} USING (flareid)
JOIN ${valid_posts} ON flare_date = post_date + 2
