WITH cells AS (
    SELECT row_id, unnest([
        {field: 'flareid', raw: c.flareid::DOUBLE, usable: true},
        {field: 'date_serial', raw: c.date_serial, usable: t.flare_date IS NOT NULL},
        {field: 'dursec', raw: c.dursec, usable: t.dursec IS NOT NULL},
        {field: 'peakcpers', raw: c.peakcpers, usable: t.peakcpers IS NOT NULL},
        {field: 'totalpeakcnts', raw: c.totalpeakcnts, usable: t.totalpeakcnts IS NOT NULL},
        {field: 'lpeakenergy', raw: c.lpeakenergy, usable: t.lpeakenergy IS NOT NULL},
        {field: 'hpeakenergy', raw: c.hpeakenergy, usable: t.hpeakenergy IS NOT NULL}
    ], recursive := true)
    FROM flare_catalogue c JOIN ${catalogue_rows} t USING (row_id)
)
SELECT row_id, field,
       CASE WHEN raw IS NULL THEN 'missing' WHEN isnan(raw) THEN 'not_a_number'
            ELSE 'out_of_range' END AS problem
FROM cells
WHERE raw IS NULL OR NOT usable
