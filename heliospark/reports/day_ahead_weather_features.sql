WITH forecasts AS (
    SELECT site_id, forecast_date AS day, time_recorded, avg(cloud_pct) AS cloud_pct,
        avg(max_temp) AS max_temp, avg(rain) AS rain, avg(snow) AS snow
    FROM daily_history
    WHERE (time_recorded + to_seconds(timezone_offset))::DATE < forecast_date
    GROUP BY site_id, day, time_recorded
    QUALIFY time_recorded = max(time_recorded) OVER (PARTITION BY site_id, day)
)
SELECT * FROM $daily_energy LEFT JOIN forecasts USING (site_id, day)
