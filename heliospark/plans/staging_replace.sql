WITH staged (table_name, site_id, as_of, value) AS (
    SELECT 'raw_solar_energy', site_id, as_of, value FROM raw_solar_energy
    UNION ALL SELECT 'raw_solar_power', site_id, as_of, value FROM raw_solar_power
    UNION ALL SELECT 'raw_five_day', site_id, as_of, max_temp FROM raw_five_day
    UNION ALL SELECT 'raw_daily', site_id, as_of, max_temp FROM raw_daily
), newest AS (
    SELECT table_name, site_id, as_of, count(*) AS row_count, sum(value) AS value_sum
    FROM staged
    WHERE as_of >= TIMESTAMP '2024-11-11'
    GROUP BY table_name, site_id, as_of
    QUALIFY as_of = max(as_of) OVER (PARTITION BY table_name, site_id)
)
SELECT unnest(['warehouse', 'fallback']) AS store, * FROM newest
