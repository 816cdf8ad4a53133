SELECT site_id, time_recorded, watts
FROM solar_power_values
WHERE time_recorded BETWEEN TIMESTAMP '2024-10-10' AND TIMESTAMP '2024-11-06 11:59:59'
