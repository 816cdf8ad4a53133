-- The rows that the accepted energy responses append to the production log.
WITH pulled AS (
    SELECT site_id, reading_time AS production_time, value AS production, as_of AS time_inserted
    FROM $readings_extract
    WHERE feed = 'energy' AND value IS NOT NULL
)
SELECT * FROM $lookback_filter
