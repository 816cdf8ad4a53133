SELECT site_id, production_time::DATE AS day,
    sum(production) AS energy_wh, count(*) AS readings, max(production) AS peak_wh,
    min(production_time) FILTER (production > 0) AS first_output,
    max(production_time) FILTER (production > 0) AS last_output
FROM $current_production
GROUP BY ALL
