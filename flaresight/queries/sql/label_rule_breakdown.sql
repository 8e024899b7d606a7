SELECT lpeakenergy, hpeakenergy, rule_no, label, count(*) AS n_flares,
       count(*) / sum(count(*)) OVER (PARTITION BY lpeakenergy, hpeakenergy) AS band_share,
       avg(dursec) AS mean_dursec, median(totalpeakcnts::DOUBLE) AS median_totalpeakcnts
FROM ${valid_flares}
GROUP BY lpeakenergy, hpeakenergy, rule_no, label
