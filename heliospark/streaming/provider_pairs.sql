WITH five_day AS (
    SELECT site_id, date_trunc('hour', time_recorded) AS hour_start, the_date AS day,
        first(max_temp ORDER BY time_recorded DESC, max_temp DESC) AS five_day_max
    FROM five_day_history
    WHERE max_temp IS NOT NULL
    GROUP BY ALL
), daily AS (
    SELECT site_id, date_trunc('hour', time_recorded) AS hour_start, forecast_date AS day,
        first(max_temp ORDER BY time_recorded DESC, max_temp DESC) AS daily_max
    FROM daily_history
    WHERE max_temp IS NOT NULL
    GROUP BY ALL
)
SELECT *, (five_day_max + daily_max) / 2 AS blended_max
FROM five_day JOIN daily USING (site_id, hour_start, day)
