SELECT line_id, month, day,
       CASE WHEN day + 2 > day(last_day(make_date(2000, month, 1))) THEN 'past_month_end'
            ELSE 'no_strong_flare' END AS reason
FROM ${valid_posts}
WHERE line_id NOT IN (SELECT line_id FROM ${stream_match_posts})
