SELECT site_id, as_of AS time_recorded, timezone, timezone_offset,
    TRY_CAST(forecast_date AS TIMESTAMP)::DATE AS forecast_date,
    TRY_CAST(sunrise AS TIMESTAMP) AS sunrise,
    TRY_CAST(sunset AS TIMESTAMP) AS sunset,
    weather_main, weather_description, min_temp, max_temp, cloud_pct, rain, snow
FROM raw_daily JOIN $staged_pull_validation USING (site_id, as_of)
WHERE feed = 'daily' AND bad_rows = 0
