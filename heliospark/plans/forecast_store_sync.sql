WITH five_day AS (
    SELECT 'warehouse' AS store, * FROM five_day_history
    UNION ALL SELECT 'fallback', * FROM fallback_five_day
), daily AS (
    SELECT 'warehouse' AS store, * FROM daily_history
    UNION ALL SELECT 'fallback', * FROM fallback_daily
), cut AS (
    SELECT 'five_day' AS feed, store, site_id, time_recorded, the_date AS day,
        [the_date::VARCHAR, (min_temp + 0)::VARCHAR, (max_temp + 0)::VARCHAR, day_phrase,
            day_precip::VARCHAR, left(day_precip_type, 50), left(day_precip_intensity, 50)] AS fields
    FROM five_day
    UNION ALL
    SELECT 'daily', store, site_id, time_recorded, forecast_date,
        [left(timezone, 100), left(weather_main, 100), left(weather_description, 100),
            [forecast_date, sunrise, sunset]::VARCHAR,
            [timezone_offset, min_temp + 0, max_temp + 0, cloud_pct, rain + 0, snow + 0]::VARCHAR]
    FROM daily
), snapshots AS (
    SELECT feed, site_id, time_recorded, count(DISTINCT day) AS days,
        list(fields ORDER BY fields) FILTER (store = 'warehouse') AS warehouse,
        list(fields ORDER BY fields) FILTER (store = 'fallback') AS fallback
    FROM cut GROUP BY ALL
)
SELECT feed, site_id, time_recorded,
    CASE
        WHEN warehouse IS NULL THEN 'to_warehouse'
        WHEN warehouse IS NOT DISTINCT FROM fallback THEN 'equal'
        WHEN fallback IS NOT NULL THEN 'different'
        WHEN feed = 'five_day' AND days < len(warehouse) THEN 'refused'
        ELSE 'to_fallback'
    END AS outcome,
    len(coalesce(warehouse, fallback)) AS warehouse_rows,
    if(outcome = 'refused', 0, len(coalesce(fallback, warehouse))) AS fallback_rows
FROM snapshots
