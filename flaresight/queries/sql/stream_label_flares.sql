SELECT flareid, row_id, received_at, label, count(*) OVER versions AS n_versions,
       bool_or(label = 1) OVER versions AS ever_strong
FROM ${valid_flares}
WINDOW versions AS (PARTITION BY flareid)
QUALIFY 1 = row_number() OVER (versions ORDER BY received_at DESC, row_id DESC)
