SELECT site_id, production_time,
    first(production ORDER BY time_inserted DESC, production DESC) AS production,
    max(time_inserted) AS time_inserted,
    count(DISTINCT time_inserted) AS versions,
    min(time_inserted) AS first_inserted,
    count(DISTINCT production) > 1 AS was_revised
FROM solar_production
GROUP BY site_id, production_time
