WITH outcomes AS (
    SELECT site_id, forecast_date AS the_date, coalesce(bool_or(rain > 0 OR snow > 0), false) AS wet
    FROM $latest_daily_forecast
    WHERE time_recorded::DATE >= forecast_date
    GROUP BY ALL
), calls AS (
    SELECT site_id, the_date, (the_date - time_recorded::DATE)::INTEGER AS lead_days,
        bool_or(day_precip) AS called_wet
    FROM five_day_history
    WHERE day_precip IS NOT NULL
    GROUP BY site_id, the_date, time_recorded
    QUALIFY time_recorded = max(time_recorded) OVER (PARTITION BY site_id, the_date, lead_days)
)
SELECT lead_days,
    count(*) FILTER (called_wet AND wet) AS hits,
    count(*) FILTER (called_wet AND NOT wet) AS false_alarms,
    count(*) FILTER (NOT called_wet AND wet) AS misses,
    count(*) FILTER (NOT called_wet AND NOT wet) AS correct_dry,
    (hits + correct_dry) / count(*) AS accuracy
FROM calls JOIN outcomes USING (site_id, the_date)
GROUP BY lead_days
