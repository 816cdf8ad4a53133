WITH days AS (
    SELECT site_id, as_of,
        doc ->> '/timezone' AS timezone,
        (doc ->> '/timezone_offset')::INTEGER AS timezone_offset,
        TIMESTAMP '1970-01-01' + to_seconds(timezone_offset) AS origin,
        unnest(json_extract(doc, '$.daily[*]')) AS day
    FROM $well_formed_payloads
    WHERE feed = 'daily'
)
SELECT site_id, as_of, timezone, timezone_offset,
    (origin + to_seconds((day ->> '/dt')::BIGINT))::VARCHAR AS forecast_date,
    (origin + to_seconds((day ->> '/sunrise')::BIGINT))::VARCHAR AS sunrise,
    (origin + to_seconds((day ->> '/sunset')::BIGINT))::VARCHAR AS sunset,
    day ->> '$.weather[#-1].main' AS weather_main,
    day ->> '$.weather[#-1].description' AS weather_description,
    1.8 * ((day ->> '/temp/min')::DOUBLE - 273.15) + 32 AS min_temp,
    1.8 * ((day ->> '/temp/max')::DOUBLE - 273.15) + 32 AS max_temp,
    (day ->> '/clouds')::INTEGER AS cloud_pct,
    coalesce((day ->> '/rain')::DOUBLE, 0) AS rain,
    coalesce((day ->> '/snow')::DOUBLE, 0) AS snow
FROM days
