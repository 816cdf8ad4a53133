WITH load_days AS (
    SELECT DISTINCT site_id, time_inserted::DATE AS load_date FROM solar_production
), known AS (
    SELECT site_id, load_date, production_time,
        first(production ORDER BY time_inserted DESC, production DESC) AS production
    FROM solar_production JOIN load_days USING (site_id)
    WHERE time_inserted::DATE <= load_date
    GROUP BY ALL
)
SELECT site_id, load_date, count(*) AS readings, sum(production) AS total_wh,
    max(production_time) AS high_water_mark
FROM known
GROUP BY ALL
