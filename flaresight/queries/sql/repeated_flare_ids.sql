WITH listed AS (
    SELECT flareid, count(*) AS n, count(DISTINCT flare_date) AS dates,
           count(DISTINCT (dursec, peakcpers, totalpeakcnts, lpeakenergy, hpeakenergy))
               FILTER (is_valid) AS versions,
           count(DISTINCT label) FILTER (is_valid) AS labels
    FROM ${catalogue_rows}
    GROUP BY flareid
), reviewed AS (
    SELECT flareid, count(*) AS n FROM reviewed_flares GROUP BY flareid
)
SELECT flareid, coalesce(listed.n, 0) AS n_catalogue, coalesce(reviewed.n, 0) AS n_reviewed,
       n_catalogue * n_reviewed AS n_joined, coalesce(dates, 0) AS n_dates,
       coalesce(versions, 0) AS n_versions, coalesce(labels, 0) AS n_labels
FROM listed FULL JOIN reviewed USING (flareid)
WHERE flareid IS NOT NULL AND (listed.n > 1 OR reviewed.n > 1)
