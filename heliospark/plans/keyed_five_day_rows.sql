-- What the fallback takes of the enclosing statement's relation "snapshots".
SELECT * REPLACE (
    left(day_precip_type, 50) AS day_precip_type,
    left(day_precip_intensity, 50) AS day_precip_intensity)
FROM snapshots
WINDOW snapshot AS (PARTITION BY site_id, time_recorded)
QUALIFY count(DISTINCT the_date) OVER snapshot = count(*) OVER snapshot
