SELECT site_id, own.day, own.energy_wh,
    sum(past.energy_wh) FILTER (own.day - past.day < 7) AS last_7_days_wh,
    sum(past.energy_wh) FILTER (own.day - past.day < 30) AS last_30_days_wh,
    count(*) FILTER (own.day - past.day < 30) AS days_in_30,
    sum(past.energy_wh) FILTER (past.day >= date_trunc('month', own.day)) AS month_to_date_wh,
    sum(past.energy_wh) FILTER (own.day - past.day = 1) AS previous_day_wh
FROM $daily_energy AS own JOIN $daily_energy AS past USING (site_id)
WHERE past.day <= own.day
GROUP BY ALL
