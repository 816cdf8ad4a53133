WITH five_day AS (
    SELECT site_id, the_date AS day, avg(max_temp) AS five_day_max,
        coalesce(bool_or(day_precip), false) AS five_day_wet
    FROM $latest_snapshot
    GROUP BY ALL
), daily AS (
    SELECT site_id, forecast_date AS day, avg(max_temp) AS daily_max,
        coalesce(bool_or(rain > 0 OR snow > 0), false) AS daily_wet
    FROM $latest_daily_forecast
    GROUP BY ALL
)
SELECT site_id, day,
    CASE WHEN daily.day IS NULL THEN 'five_day_only' WHEN five_day.day IS NULL THEN 'daily_only'
        ELSE 'both' END AS coverage,
    five_day_max, daily_max, five_day_wet, daily_wet, five_day_wet = daily_wet AS wet_agrees
FROM five_day FULL JOIN daily USING (site_id, day)
