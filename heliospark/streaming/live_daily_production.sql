SELECT site_id, production_time::DATE AS day, sum(production) AS energy_wh, count(*) AS readings,
    max(time_inserted) AS updated_at
FROM $current_production
GROUP BY ALL
