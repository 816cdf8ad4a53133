WITH five_day AS $five_day_feed_load,
daily AS $daily_feed_load,
first_forecasts AS (
    SELECT site_id, min(as_of) AS arrived
    FROM $well_formed_payloads
    WHERE feed IN ('five_day', 'daily')
    GROUP BY site_id
), five_day_rows AS (
    SELECT * FROM five_day_history LEFT JOIN first_forecasts USING (site_id)
    UNION ALL
    SELECT * EXCLUDE (store), time_recorded
    FROM five_day ANTI JOIN five_day_history USING (site_id, time_recorded)
    WHERE store = 'warehouse'
), daily_rows AS (
    SELECT * FROM daily_history LEFT JOIN first_forecasts USING (site_id)
    UNION ALL
    SELECT * EXCLUDE (store), time_recorded
    FROM daily ANTI JOIN daily_history USING (site_id, time_recorded)
    WHERE store = 'warehouse'
), stored AS (
    SELECT target, site_id, value FROM $readings_feed_load WHERE target <> 'solar_power_values'
    UNION ALL SELECT 'five_day_history', site_id, max_temp FROM five_day_rows
    UNION ALL SELECT 'daily_history', site_id, max_temp FROM daily_rows
    UNION ALL SELECT 'five_day_fallback', site_id, max_temp FROM five_day WHERE store = 'fallback'
    UNION ALL SELECT 'daily_fallback', site_id, max_temp FROM daily WHERE store = 'fallback'
    UNION ALL SELECT 'combined_weather', site_id, max_temp FROM $replayed_refreshes
)
SELECT target, site_id, count(*) AS row_count, sum(value) AS value_sum FROM stored GROUP BY ALL
