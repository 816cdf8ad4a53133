SELECT site_id, forecast_date, min(sunrise) AS sunrise, max(sunset) AS sunset,
    epoch(max(sunset) - min(sunrise)) / 3600 AS daylight,
    count(DISTINCT timezone_offset) AS offsets,
    epoch(max(sunset - to_seconds(timezone_offset)) - min(sunrise - to_seconds(timezone_offset)))
        / 3600 AS true_daylight
FROM daily_history
WHERE forecast_date IS NOT NULL
GROUP BY site_id, forecast_date
