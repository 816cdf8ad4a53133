WITH compared AS (
    SELECT site_id, reading_time, as_of,
        lag(as_of) OVER reading AS previous_as_of,
        lag(value) OVER reading AS old_value,
        value AS new_value,
        max(if(value IS NULL, NULL, reading_time)) OVER earlier_pulls AS reached
    FROM $conform_readings
    WHERE feed = 'energy'
    WINDOW reading AS (PARTITION BY site_id, reading_time ORDER BY as_of),
        earlier_pulls AS (PARTITION BY site_id ORDER BY as_of
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT * EXCLUDE (reached),
    CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'withdrawn'
        ELSE 'revised' END AS change,
    coalesce(reading_time < reached - INTERVAL 4 HOUR, false) AS beyond_lookback
FROM compared
WHERE previous_as_of IS NOT NULL AND old_value IS DISTINCT FROM new_value
