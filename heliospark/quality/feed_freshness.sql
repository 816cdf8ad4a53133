WITH stored AS (
    SELECT site_id, 'solar_production' AS target, time_inserted AS stamp,
        production_time::DATE AS day
    FROM solar_production
    UNION ALL SELECT site_id, 'five_day_history', time_recorded, the_date FROM five_day_history
    UNION ALL SELECT site_id, 'daily_history', time_recorded, forecast_date FROM daily_history
), gaps AS (
    SELECT *, epoch(stamp - lag(stamp) OVER (PARTITION BY site_id, target ORDER BY stamp)) AS gap
    FROM stored
), expected AS (
    SELECT site_id, unnest(['solar_production', 'five_day_history', 'daily_history']) AS target
    FROM sites
)
SELECT site_id, target,
    count(DISTINCT stamp) AS loads,
    max(stamp) AS last_load,
    max(day) AS newest_day,
    max(nullif(gap, 0)) / 3600 AS longest_gap_hours,
    coalesce(last_load < TIMESTAMP '2024-11-09', true) AS is_stale
FROM expected LEFT JOIN gaps USING (site_id, target)
GROUP BY site_id, target
