SELECT site_id, max(production_time) AS high_water_mark FROM solar_production GROUP BY site_id
