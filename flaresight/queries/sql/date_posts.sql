SELECT row_number() OVER (ORDER BY line_id) AS post_index,
       line_id, urllink, isvideo, month, day, year, post_date
FROM ${valid_posts}
