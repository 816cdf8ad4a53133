SELECT site_id, time_recorded, watts
FROM (
    SELECT site_id, time_recorded, watts, NULL AS as_of FROM solar_power_values
    UNION ALL
    SELECT site_id, reading_time, value, as_of FROM $conform_readings WHERE feed = 'power'
)
QUALIFY 1 = rank() OVER (PARTITION BY site_id, time_recorded ORDER BY as_of DESC NULLS LAST)
