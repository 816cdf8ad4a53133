WITH energy AS (
    SELECT site_id, date::DATE AS day, sum(value) AS energy_wh, count(*) AS readings
    FROM solar_values WHERE value IS NOT NULL GROUP BY ALL
), peaks AS (
    SELECT site_id, time_recorded::DATE AS day, max(watts) AS peak_watts
    FROM solar_power_values WHERE watts IS NOT NULL GROUP BY ALL
), conditions AS (
    SELECT site_id, the_date AS day, max_temp, day_phrase, day_precip FROM fallback_five_day
    QUALIFY time_recorded = max(time_recorded) OVER (PARTITION BY site_id, the_date)
), daily AS (
    SELECT *, max(time_recorded) OVER (PARTITION BY site_id, forecast_date) AS newest
    FROM fallback_daily
), sky AS (
    SELECT site_id, forecast_date AS day, avg(cloud_pct) FILTER (time_recorded = newest) AS cloud_pct,
        epoch(max(sunset) - min(sunrise)) / 3600 AS daylight
    FROM daily GROUP BY ALL
)
SELECT site_id, day, energy_wh, coalesce(readings, 0) AS readings, peak_watts,
    max_temp, day_phrase, day_precip, cloud_pct, daylight
FROM energy FULL JOIN peaks USING (site_id, day)
    LEFT JOIN conditions USING (site_id, day) LEFT JOIN sky USING (site_id, day)
