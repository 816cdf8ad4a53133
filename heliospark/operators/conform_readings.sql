SELECT feed, site_id, TRY_CAST(date AS TIMESTAMP) AS reading_time, value, as_of
FROM (
    SELECT 'energy' AS feed, * FROM raw_solar_energy
    UNION ALL SELECT 'power', * FROM raw_solar_power
)
JOIN $staged_pull_validation USING (feed, site_id, as_of)
WHERE is_clean
