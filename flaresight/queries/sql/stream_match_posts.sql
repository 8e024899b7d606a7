SELECT line_id, ftpcs, fdur, fpeakcountps, flenergy, fhenergy, month AS imonth
FROM ${strong_dated_flares} JOIN ${valid_posts} ON fmonth = month AND fdate = day + 2
