SELECT site_id, forecast_date, min(sunrise) AS sunrise, max(sunset) AS sunset
FROM daily_history
WHERE forecast_date IS NOT NULL
GROUP BY site_id, forecast_date
