WITH five_day_rows AS (SELECT *, time_recorded AS arrived FROM fallback_five_day),
daily_rows AS (SELECT *, time_recorded AS arrived FROM fallback_daily)
SELECT 'solar_production' AS target, site_id, TIMESTAMP '2024-11-10' AS load_stamp,
    date::DATE AS day, date AS reading_time, value,
    NULL::VARCHAR AS phrase, NULL::TIMESTAMP AS sunrise, NULL::TIMESTAMP AS sunset,
    NULL::DOUBLE AS daylight
FROM solar_values WHERE value IS NOT NULL
UNION ALL
SELECT 'five_day_history', site_id, time_recorded, the_date, NULL, max_temp,
    day_phrase, NULL, NULL, NULL
FROM fallback_five_day
UNION ALL
SELECT 'daily_history', site_id, time_recorded, forecast_date, NULL, max_temp,
    weather_description, sunrise, sunset, NULL
FROM fallback_daily
UNION ALL
SELECT 'combined_weather', site_id, time_recorded, the_date, NULL, max_temp,
    day_phrase, sunrise, sunset, daylight
FROM $replayed_refreshes
