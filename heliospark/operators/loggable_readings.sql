SELECT site_id, TRY_CAST(date AS TIMESTAMP) AS production_time, value AS production,
    as_of AS time_inserted
FROM raw_solar_energy JOIN $staged_pull_validation USING (site_id, as_of)
WHERE feed = 'energy' AND bad_rows = 0 AND date IS NOT NULL AND value IS NOT NULL
