-- Every scraped line with its fields, its date, and the reason why it is no post.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(line) THEN line ELSE 'null' END AS document FROM post_lines
), split AS (
    SELECT *, regexp_extract_all(document ->> '$.metadata', '[^\t-\r\x{85}\p{Z}]+') AS tokens
    FROM documents
)
SELECT line_id, hashtag, scraped_at, line,
       document ->> '$.urllink' AS urllink,
       TRY_CAST(document ->> '$.isvideo' AS INTEGER) AS isvideo,
       list_position(string_split('Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec', ' '),
                     tokens[-6])::INTEGER AS month,
       TRY_CAST(split_part(tokens[-5], ',', 1) AS INTEGER) AS day,
       TRY_CAST(tokens[-4] AS INTEGER) AS year,
       CASE WHEN year BETWEEN 1900 AND 9999
            THEN TRY_CAST(concat_ws('-', year, month, day) AS DATE) END AS post_date,
       CASE WHEN json_type(document) <> 'OBJECT' THEN 'not_json'
            WHEN json_type(document, '$.urllink') IS DISTINCT FROM 'VARCHAR' THEN 'urllink'
            WHEN coalesce((document -> '$.isvideo')::VARCHAR, '') NOT IN ('0', '1') THEN 'isvideo'
            WHEN json_type(document, '$.metadata') IS DISTINCT FROM 'VARCHAR' THEN 'metadata'
            WHEN len(tokens) < 6 THEN 'too_short'
            WHEN month IS NULL THEN 'month'
            WHEN NOT regexp_full_match(tokens[-5], '[0-9]{1,9}(,.*)?') THEN 'day'
            WHEN NOT regexp_full_match(tokens[-4], '[0-9]{1,9}') THEN 'year' END AS reason
FROM split
