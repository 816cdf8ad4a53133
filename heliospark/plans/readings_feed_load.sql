SELECT if(feed = 'energy', 'solar_values', 'solar_power_values') AS target,
    site_id, reading_time, value, NULL::TIMESTAMP AS time_inserted
FROM $upserted_responses
UNION ALL SELECT 'solar_production', * FROM solar_production
UNION ALL SELECT 'solar_production', * FROM $logged_responses
