SELECT site_id, date, value
FROM (
    SELECT site_id, date, value, NULL AS as_of FROM solar_values
    UNION ALL
    SELECT site_id, reading_time, value, as_of FROM $conform_readings WHERE feed = 'energy'
)
QUALIFY 1 = rank() OVER (PARTITION BY site_id, date ORDER BY as_of DESC NULLS LAST)
