SELECT site_id, date, value
FROM solar_values
WHERE date >= TIMESTAMP '2024-10-06' AND date < TIMESTAMP '2024-11-06'
