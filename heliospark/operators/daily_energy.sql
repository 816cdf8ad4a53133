SELECT site_id, date::DATE AS day, sum(value) AS energy_wh
FROM solar_values
WHERE value IS NOT NULL
GROUP BY ALL
