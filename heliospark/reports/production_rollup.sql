WITH members AS (
    SELECT site_id, production_time, production,
        unnest(['site', 'timezone', 'fleet']) AS level,
        unnest([site_id::VARCHAR, coalesce(timezone, 'unknown'), 'all']) AS member
    FROM $current_production LEFT JOIN sites USING (site_id)
), periods AS (
    SELECT *, unnest([strftime(production_time, '%Y-%m'), 'all']) AS period FROM members
)
SELECT level, member, period, sum(production) AS energy_wh,
    count(DISTINCT site_id) AS site_count,
    count(DISTINCT (site_id, production_time::DATE)) AS site_days
FROM periods
GROUP BY ALL
