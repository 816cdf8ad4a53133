WITH sound AS (
    SELECT site_id, TRY_CAST(date AS TIMESTAMP) AS date, value, as_of
    FROM (SELECT DISTINCT * FROM raw_solar_energy) AS line
    WHERE strftime(try_strptime(line.date, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = line.date
    QUALIFY count(*) OVER (PARTITION BY site_id, as_of, line.date) = 1
)
SELECT * FROM (SELECT * FROM sound UNION ALL SELECT site_id, date, value, NULL FROM solar_values)
QUALIFY 1 = rank() OVER (PARTITION BY site_id, date ORDER BY as_of DESC NULLS LAST)
