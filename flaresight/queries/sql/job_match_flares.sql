SELECT * EXCLUDE (line_id) FROM ${stream_match_posts}
