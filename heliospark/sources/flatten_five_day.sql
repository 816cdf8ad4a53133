WITH days AS (
    SELECT site_id, as_of, unnest(json_extract(doc, '$.DailyForecasts[*]')) AS day
    FROM $well_formed_payloads
    WHERE feed = 'five_day'
), described AS (
    SELECT *, day ->> '/Day/PrecipitationType' AS kind, day ->> '/Day/PrecipitationIntensity' AS how
    FROM days
)
SELECT site_id, as_of,
    day ->> '/Date' AS the_date,
    (day ->> '/Temperature/Minimum/Value')::DOUBLE AS min_temp,
    (day ->> '/Temperature/Maximum/Value')::DOUBLE AS max_temp,
    day ->> '/Day/IconPhrase' AS day_phrase,
    (day ->> '/Day/HasPrecipitation')::BOOLEAN AS day_precip,
    if(kind IS NULL OR how IS NULL, '', kind) AS day_precip_type,
    if(kind IS NULL OR how IS NULL, '', how) AS day_precip_intensity
FROM described
