-- Both current-state tables after all accepted readings responses.
WITH pulled AS (
    SELECT feed, site_id, reading_time, value, as_of
    FROM $readings_extract
    WINDOW pull AS (PARTITION BY feed, site_id, as_of)
    QUALIFY count(DISTINCT reading_time) OVER pull = count(*) OVER pull
)
SELECT * FROM (
    SELECT * FROM pulled
    UNION ALL SELECT 'energy', site_id, date, value, NULL FROM solar_values
    UNION ALL SELECT 'power', site_id, time_recorded, watts, NULL FROM solar_power_values
)
QUALIFY 1 = rank() OVER (PARTITION BY feed, site_id, reading_time ORDER BY as_of DESC NULLS LAST)
