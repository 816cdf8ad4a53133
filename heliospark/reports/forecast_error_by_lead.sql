WITH forecasts AS (
    SELECT provider, site_id, day, time_recorded, avg(max_temp) AS high,
        (day - time_recorded::DATE)::INTEGER AS lead_days
    FROM (
        SELECT 'five_day', site_id, the_date, time_recorded, max_temp FROM five_day_history
        UNION ALL SELECT 'daily', site_id, forecast_date, time_recorded, max_temp FROM daily_history
    ) AS history (provider, site_id, day, time_recorded, max_temp)
    WHERE day IS NOT NULL AND max_temp IS NOT NULL
    GROUP BY ALL
), errors AS (
    SELECT provider, lead_days, high - first_value(high) OVER newest_first AS error
    FROM forecasts
    WINDOW newest_first AS (PARTITION BY provider, site_id, day ORDER BY time_recorded DESC)
    QUALIFY lead_days >= 1 AND first_value(lead_days) OVER newest_first <= 0
)
SELECT provider, lead_days, count(*) AS forecasts,
    avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM errors
GROUP BY ALL
