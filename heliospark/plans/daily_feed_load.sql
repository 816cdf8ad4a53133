WITH snapshots AS (
    SELECT site_id, as_of AS time_recorded, * EXCLUDE (site_id, as_of) REPLACE (
        forecast_date::TIMESTAMP::DATE AS forecast_date,
        sunrise::TIMESTAMP AS sunrise,
        sunset::TIMESTAMP AS sunset)
    FROM $daily_extract
)
SELECT 'warehouse' AS store, * FROM snapshots
UNION ALL
SELECT 'fallback', * REPLACE (
    left(timezone, 100) AS timezone,
    left(weather_main, 100) AS weather_main,
    left(weather_description, 100) AS weather_description)
FROM snapshots
