SELECT site_id, time_recorded::DATE AS day,
    max(watts) AS peak_watts,
    first(time_recorded ORDER BY watts DESC, time_recorded) AS peak_time,
    count(*) AS readings,
    avg(watts) AS mean_watts,
    if(peak_kw > 0, peak_watts / (1000 * peak_kw), NULL) AS share_of_rating
FROM solar_power_values LEFT JOIN sites USING (site_id)
WHERE watts IS NOT NULL
GROUP BY site_id, day, peak_kw
