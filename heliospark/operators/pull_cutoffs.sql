-- The cutoff of each new pull in the enclosing statement's relation "pulled".
WITH pulls AS (
    SELECT site_id, time_inserted, max(production_time) AS newest
    FROM pulled ANTI JOIN solar_production USING (site_id, time_inserted)
    GROUP BY ALL
)
SELECT site_id, time_inserted, greatest(
    (SELECT max(production_time) FROM solar_production WHERE site_id = pull.site_id),
    (SELECT max(newest) FROM pulls
        WHERE site_id = pull.site_id AND time_inserted < pull.time_inserted)
) - INTERVAL 4 HOUR AS cutoff
FROM pulls AS pull
