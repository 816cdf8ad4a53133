SELECT *, count(DISTINCT time_recorded) OVER site_day AS snapshots
FROM daily_history
WHERE forecast_date IS NOT NULL
WINDOW site_day AS (PARTITION BY site_id, forecast_date)
QUALIFY time_recorded = max(time_recorded) OVER site_day
