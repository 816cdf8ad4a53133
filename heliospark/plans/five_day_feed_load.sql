WITH snapshots AS (
    SELECT site_id, as_of AS time_recorded, TRY_CAST(left(the_date, 10) AS DATE) AS the_date,
        min_temp, max_temp, nullif(day_phrase, '') AS day_phrase,
        day_precip, day_precip_type, day_precip_intensity
    FROM $flatten_five_day
)
SELECT 'warehouse' AS store, * FROM snapshots
UNION ALL
SELECT 'fallback', * FROM $keyed_five_day_rows
