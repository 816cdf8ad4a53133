WITH centred AS (
    SELECT site_id, date AS reading_time, value,
        median(value) OVER (PARTITION BY site_id, hour(date)) AS median_wh
    FROM solar_values
    WHERE value > 0
)
SELECT *, median(abs(value - median_wh)) OVER site_hour AS mad_wh
FROM centred
WINDOW site_hour AS (PARTITION BY site_id, hour(reading_time))
QUALIFY count(*) OVER site_hour >= 20 AND mad_wh > 0 AND value - median_wh > 10 * mad_wh
