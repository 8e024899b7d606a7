WITH strong AS (SELECT flare_date, count(*) AS n FROM ${strong_flares} GROUP BY ALL),
     lags AS (SELECT unnest(range(-10, 11))::INTEGER AS lag_days)
SELECT lag_days, count(calendar_date) AS n_days,
       nullif(corr(n_posts, coalesce(strong.n, 0)), 'NaN'::DOUBLE) AS correlation
FROM lags
LEFT JOIN ${daily_flares_and_posts} ON true
LEFT JOIN strong ON flare_date = calendar_date - lag_days
GROUP BY lag_days
