WITH records AS (
    SELECT DISTINCT ftpcs, fdur, flenergy, fhenergy, imonth FROM ${read_matches}
), terms AS (
    SELECT *, unnest(range(8)) AS place,
           unnest([ftpcs, ftpcs ** 2, fdur, fdur ** 2, flenergy, flenergy ** 2,
                   fhenergy, fhenergy ** 2]) AS term
    FROM records
), standardised AS (
    SELECT *,
           coalesce((term - avg(term) OVER same) / nullif(stddev_samp(term) OVER same, 0), 0) AS z
    FROM terms
    WINDOW same AS (PARTITION BY place)
)
SELECT ftpcs, fdur, flenergy, fhenergy, imonth,
       list(term ORDER BY place) AS features, list(z ORDER BY place) AS scaled
FROM standardised
GROUP BY ALL
