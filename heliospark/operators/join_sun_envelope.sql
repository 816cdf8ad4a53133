SELECT forecast.site_id, the_date, forecast.* EXCLUDE (site_id, the_date), sunrise, sunset
FROM five_day_history AS forecast
JOIN $sun_envelope AS sun ON sun.site_id = forecast.site_id AND forecast_date = the_date
