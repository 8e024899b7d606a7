WITH added AS (
    SELECT year(make_timestamp(epoch_us(greatest(received_at, scraped_at))))::INTEGER AS load_year,
           f.month AS imonth, count(*) AS n_new
    FROM ${strong_flares} f JOIN ${valid_posts} p ON f.month = p.month AND f.day = p.day + 2
    GROUP BY ALL
)
SELECT *, sum(n_new) OVER (PARTITION BY imonth ORDER BY load_year)::BIGINT AS n_total FROM added
