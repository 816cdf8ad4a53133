SELECT * REPLACE (
    left(timezone, 100) AS timezone,
    left(weather_main, 100) AS weather_main,
    left(weather_description, 100) AS weather_description)
FROM $conform_daily
