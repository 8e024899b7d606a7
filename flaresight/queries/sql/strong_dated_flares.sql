SELECT dursec AS fdur, peakcpers AS fpeakcountps, totalpeakcnts AS ftpcs, lpeakenergy AS flenergy,
       hpeakenergy AS fhenergy, month AS fmonth, day AS fdate
FROM ${strong_reviews} JOIN ${date_flares} USING (flareid)
