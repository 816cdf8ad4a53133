SELECT site_id, production_time::DATE AS day,
    count(*) FILTER (value = production) AS equal_readings,
    count(*) FILTER (value <> production) AS different_readings,
    count(*) FILTER (production IS NULL) AS only_in_values,
    count(*) FILTER (value IS NULL) AS only_in_log,
    coalesce(sum(value), 0) AS values_wh,
    coalesce(sum(production), 0) AS log_wh
FROM (SELECT site_id, date AS production_time, value FROM solar_values WHERE value IS NOT NULL)
FULL JOIN $current_production USING (site_id, production_time)
GROUP BY ALL
