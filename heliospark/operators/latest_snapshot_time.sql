SELECT site_id, the_date, max(time_recorded) AS time_recorded,
    count(DISTINCT time_recorded) AS snapshots
FROM five_day_history
WHERE the_date IS NOT NULL
GROUP BY site_id, the_date
