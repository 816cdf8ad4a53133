WITH versions AS (
    SELECT site_id, production_time, max(production) AS production, time_inserted
    FROM solar_production
    GROUP BY ALL
)
SELECT * FROM versions
QUALIFY production IS DISTINCT FROM
    lag(production) OVER (PARTITION BY site_id, production_time ORDER BY time_inserted)
