-- A time takes the offset of the day before, unless only the offset of the day after explains it.
WITH zoned AS MATERIALIZED (
    SELECT site_id, date, value, timezone
    FROM solar_values JOIN sites USING (site_id)
    WHERE value IS NOT NULL AND timezone IN (SELECT name FROM pg_timezone_names())
), candidates AS (
    SELECT *,
        timezone('UTC', timezone(timezone, date - INTERVAL 1 DAY)) + INTERVAL 1 DAY AS by_old,
        timezone('UTC', timezone(timezone, date + INTERVAL 1 DAY)) - INTERVAL 1 DAY AS by_new,
        timezone(timezone, timezone('UTC', by_old)) = date AS old_fits,
        timezone(timezone, timezone('UTC', by_new)) = date AS new_fits
    FROM zoned
)
SELECT date_trunc('hour', if(new_fits AND NOT old_fits, by_new, by_old)) AS hour_utc,
    sum(value) AS energy_wh, count(*) AS readings, count(DISTINCT site_id) AS site_count
FROM candidates
GROUP BY ALL
