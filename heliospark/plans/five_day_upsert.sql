WITH seeded AS (
    WITH snapshots AS (SELECT * FROM five_day_history) SELECT * FROM $keyed_five_day_rows
), pulled AS (
    WITH snapshots AS $conform_five_day SELECT * FROM $keyed_five_day_rows
)
SELECT * FROM pulled
UNION ALL
SELECT * FROM seeded ANTI JOIN pulled USING (site_id, time_recorded, the_date)
