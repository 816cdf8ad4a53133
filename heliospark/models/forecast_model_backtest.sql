WITH points AS (SELECT * FROM $day_ahead_weather_features WHERE cloud_pct IS NOT NULL)
SELECT site_id, own.day, count(*) AS training_days, own.energy_wh AS actual_wh,
    greatest(0, regr_intercept(past.energy_wh, past.cloud_pct)
        + regr_slope(past.energy_wh, past.cloud_pct) * own.cloud_pct) AS predicted_wh,
    avg(past.energy_wh) AS baseline_wh
FROM points AS own JOIN points AS past USING (site_id)
WHERE past.day < own.day
GROUP BY site_id, own.day, own.energy_wh, own.cloud_pct
HAVING training_days >= 7 AND count(DISTINCT past.cloud_pct) > 1
