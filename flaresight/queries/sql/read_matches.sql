WITH fields AS (
    SELECT line_id, list_transform(
        json_extract(CASE WHEN json_valid(line) THEN line END,
                     ['$.ftpcs', '$.fdur', '$.fpeakcountps',
                      '$.flenergy', '$.fhenergy', '$.imonth']),
        lambda field: CASE
            WHEN json_type(field) = 'DOUBLE' THEN TRY_CAST(trunc(field::DOUBLE) AS BIGINT)
            WHEN regexp_full_match(field ->> '$', ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(field ->> '$' AS BIGINT) END) AS numbers
    FROM match_lines
)
SELECT line_id, numbers[1] AS ftpcs, numbers[2] AS fdur, numbers[3] AS fpeakcountps,
       numbers[4] AS flenergy, numbers[5] AS fhenergy, TRY_CAST(numbers[6] AS INTEGER) AS imonth
FROM fields
WHERE ftpcs IS NOT NULL AND fdur IS NOT NULL AND flenergy IS NOT NULL AND fhenergy IS NOT NULL
  AND imonth BETWEEN 1 AND 12
