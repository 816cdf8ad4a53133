WITH phrases AS (
    SELECT DISTINCT site_id, the_date AS day,
        coalesce(nullif(trim(lower(day_phrase), ' '), ''), 'unknown') AS phrase
    FROM $latest_snapshot
)
SELECT phrase, count(*) AS site_days,
    avg(site_yield) AS mean_yield, median(site_yield) AS median_yield
FROM $daily_yield JOIN phrases USING (site_id, day)
GROUP BY phrase
