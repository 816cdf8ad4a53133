SELECT known.site_id, date AS production_time, value AS production,
    (SELECT max(time_inserted) FROM solar_production) + INTERVAL 1 SECOND AS time_inserted,
    logged.production AS previous_production
FROM solar_values AS known
LEFT JOIN $current_production AS logged
    ON logged.site_id = known.site_id AND logged.production_time = date
WHERE value IS NOT NULL AND value IS DISTINCT FROM logged.production
