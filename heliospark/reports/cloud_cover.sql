SELECT site_id, forecast_date AS day, avg(cloud_pct) AS cloud_pct
FROM $latest_daily_forecast
WHERE cloud_pct IS NOT NULL
GROUP BY ALL
