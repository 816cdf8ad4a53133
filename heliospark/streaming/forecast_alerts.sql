WITH views AS (
    SELECT site_id, the_date, time_recorded, max(max_temp) AS high, bool_or(day_precip) AS wet
    FROM five_day_history
    WHERE the_date IS NOT NULL
    GROUP BY ALL
)
SELECT site_id, the_date, time_recorded,
    lag(time_recorded) OVER site_day AS previous_recorded,
    lag(high) OVER site_day AS old_max_temp, high AS new_max_temp,
    lag(wet) OVER site_day AS old_wet, wet AS new_wet
FROM views
WINDOW site_day AS (PARTITION BY site_id, the_date ORDER BY time_recorded)
QUALIFY round(abs(new_max_temp - old_max_temp), 6) >= 5 OR new_wet <> old_wet
