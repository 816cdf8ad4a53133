WITH hours AS (
    SELECT site_id, date_trunc('hour', date) AS hour_start, sum(value) AS wh
    FROM solar_values
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT site_id, date_trunc('month', hour_start)::DATE AS month,
    hour(hour_start)::INTEGER AS hour_of_day,
    count(*) AS days, avg(wh) AS mean_wh, median(wh) AS median_wh, max(wh) AS max_wh
FROM hours
GROUP BY ALL
