WITH pairs AS (
    SELECT site_id, lag(date) OVER site AS left_time, lag(value) OVER site AS left_value,
        date AS right_time, value AS right_value
    FROM solar_values
    WHERE value IS NOT NULL
    WINDOW site AS (PARTITION BY site_id ORDER BY date)
), marks AS (
    SELECT *,
        unnest(range(time_bucket(INTERVAL 15 MINUTE, left_time), right_time, INTERVAL 15 MINUTE))
            AS reading_time
    FROM pairs
    WHERE right_time <= left_time + INTERVAL 2 HOUR
)
SELECT site_id, reading_time,
    left_value + (right_value - left_value)
        * epoch(reading_time - left_time) / epoch(right_time - left_time) AS value,
    left_time, right_time
FROM marks
WHERE reading_time > left_time
