SELECT forecast.* REPLACE (
        round(min_temp)::BIGINT AS min_temp, round(max_temp)::BIGINT AS max_temp),
    sunrise, sunset, epoch(sunset - sunrise) / 3600 AS daylight
FROM $latest_snapshot AS forecast
JOIN $sun_envelope AS sun ON sun.site_id = forecast.site_id AND forecast_date = the_date
