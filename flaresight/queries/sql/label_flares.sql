SELECT row_number() OVER (ORDER BY row_id) - 1 AS row_index,
       row_id, flareid, dursec, peakcpers, totalpeakcnts, lpeakenergy, hpeakenergy, label
FROM ${valid_flares}
