SELECT * REPLACE (
    nullif(timezone, '') AS timezone,
    nullif(weather_main, '') AS weather_main,
    nullif(weather_description, '') AS weather_description)
FROM $flatten_daily
