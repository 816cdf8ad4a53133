SELECT 'five_day' AS feed, site_id, time_recorded, count(*) AS row_count
FROM (SELECT site_id, as_of AS time_recorded FROM raw_five_day)
ANTI JOIN five_day_history USING (site_id, time_recorded)
GROUP BY ALL
UNION ALL
SELECT 'daily', site_id, time_recorded, count(*)
FROM (SELECT site_id, as_of AS time_recorded FROM raw_daily)
ANTI JOIN daily_history USING (site_id, time_recorded)
GROUP BY ALL
