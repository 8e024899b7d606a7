-- The scraped lines that are posts with a readable date.
SELECT * FROM ${parsed_post_lines} WHERE reason IS NULL
