-- Every catalogue row with its truncated measures, validity, deciding rule, label and date.
WITH typed AS (
    SELECT row_id, flareid, received_at, datemode,
           TRY_CAST(trunc(dursec) AS BIGINT) AS dursec,
           TRY_CAST(trunc(peakcpers) AS BIGINT) AS peakcpers,
           TRY_CAST(trunc(totalpeakcnts) AS BIGINT) AS totalpeakcnts,
           TRY_CAST(trunc(lpeakenergy) AS BIGINT) AS lpeakenergy,
           TRY_CAST(trunc(hpeakenergy) AS BIGINT) AS hpeakenergy,
           TRY_CAST(floor(floor(date_serial * 86400 + 0.5) / 86400) AS INTEGER) AS days
    FROM flare_catalogue
), ruled AS (
    SELECT *,
           flareid IS NOT NULL AND dursec IS NOT NULL AND peakcpers IS NOT NULL
               AND totalpeakcnts IS NOT NULL AND lpeakenergy IS NOT NULL
               AND hpeakenergy IS NOT NULL AS is_valid,
           CASE WHEN lpeakenergy < 6 AND hpeakenergy < 12 THEN 1
                WHEN lpeakenergy >= 25 AND hpeakenergy >= 50 THEN 2
                WHEN peakcpers >= 100 AND totalpeakcnts >= 30000 THEN 3
                ELSE 4 END AS rule_no,
           CASE WHEN datemode = 0 AND days BETWEEN 61 AND DATE '9999-12-31' - DATE '1899-12-30'
                THEN DATE '1899-12-30' + days
                WHEN datemode = 1 AND days BETWEEN 1 AND DATE '9999-12-31' - DATE '1904-01-01'
                THEN DATE '1904-01-01' + days END AS flare_date
    FROM typed
)
SELECT *, (rule_no IN (2, 3))::INTEGER AS label,
       month(flare_date)::INTEGER AS month, day(flare_date)::INTEGER AS day
FROM ruled
