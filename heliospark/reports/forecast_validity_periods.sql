WITH unambiguous AS (
    SELECT site_id, the_date, time_recorded, struct_pack(
        min_temp, max_temp, day_phrase, day_precip, day_precip_type, day_precip_intensity) AS said
    FROM (SELECT DISTINCT * FROM five_day_history WHERE the_date IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY site_id, the_date, time_recorded) = 1
), runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY site_id, the_date ORDER BY time_recorded)
        - row_number() OVER (PARTITION BY site_id, the_date, said ORDER BY time_recorded) AS run
    FROM unambiguous
), periods AS (
    SELECT site_id, the_date, said, run, min(time_recorded) AS valid_from, count(*) AS snapshots
    FROM runs
    GROUP BY ALL
)
SELECT site_id, the_date, valid_from,
    lead(valid_from) OVER (PARTITION BY site_id, the_date ORDER BY valid_from) AS valid_to,
    snapshots, said.*
FROM periods
