WITH reported AS (
    SELECT site_id, date, value, date::DATE AS forecast_date, coalesce(value, 0) <= 0 AS is_dead
    FROM solar_values
    QUALIFY date <= max(if(value IS NULL, NULL, date)) OVER (PARTITION BY site_id)
), runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY site_id, forecast_date ORDER BY date)
            - row_number() OVER (PARTITION BY site_id, forecast_date, is_dead ORDER BY date) AS run
    FROM reported JOIN $sun_envelope USING (site_id, forecast_date)
    WHERE date BETWEEN sunrise + INTERVAL 1 HOUR AND sunset - INTERVAL 1 HOUR
)
SELECT site_id, min(date) AS outage_start, max(date) AS outage_end,
    count(*) AS readings, count(*) - count(value) AS null_readings
FROM runs
WHERE is_dead
GROUP BY site_id, forecast_date, run
HAVING readings >= 4
