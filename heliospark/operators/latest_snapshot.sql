SELECT * FROM five_day_history
WHERE the_date IS NOT NULL
QUALIFY time_recorded = max(time_recorded) OVER (PARTITION BY site_id, the_date)
