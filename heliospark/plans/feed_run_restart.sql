WITH solar_production AS (SELECT * FROM main.solar_production LIMIT 0),
five_day_rows AS (
    SELECT *, time_recorded AS arrived FROM $five_day_feed_load WHERE store = 'warehouse'
), daily_rows AS (
    SELECT *, time_recorded AS arrived FROM $daily_feed_load WHERE store = 'warehouse'
), stored (target, site_id, load_stamp, day) AS (
    SELECT 'solar_production', site_id, time_inserted, production_time::DATE FROM $logged_responses
    UNION ALL SELECT 'five_day_history', site_id, time_recorded, the_date FROM five_day_rows
    UNION ALL SELECT 'daily_history', site_id, time_recorded, forecast_date FROM daily_rows
    UNION ALL SELECT 'combined_weather', site_id, time_recorded, the_date FROM $replayed_refreshes
)
SELECT target, site_id, load_stamp,
    count(*) AS row_count, min(day) AS first_day, max(day) AS last_day
FROM stored
GROUP BY ALL
