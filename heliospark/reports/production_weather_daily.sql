WITH weather AS (
    SELECT site_id, the_date AS day, min(min_temp) AS min_temp, max(max_temp) AS max_temp,
        min(day_phrase) AS day_phrase, bool_or(day_precip) AS day_precip, daylight
    FROM $combined_weather
    GROUP BY ALL
)
SELECT weather.*, energy_wh, coalesce(readings, 0) AS readings
FROM weather LEFT JOIN $daily_production USING (site_id, day)
