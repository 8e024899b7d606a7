SELECT line_id, line, reason FROM ${parsed_post_lines} WHERE reason IS NOT NULL
