WITH undisturbed AS $hourly_feed_run,
given AS (
    SELECT 'solar_production' AS target, site_id, production AS value FROM solar_production
    UNION ALL SELECT 'five_day_history', site_id, max_temp FROM five_day_history
    UNION ALL SELECT 'daily_history', site_id, max_temp FROM daily_history
)
SELECT 'recovered' AS phase, *, false AS run_failed FROM undisturbed
UNION ALL
SELECT 'outage', *, true FROM undisturbed
WHERE target IN ('solar_values', 'five_day_fallback', 'daily_fallback')
UNION ALL
SELECT 'outage', target, site_id, count(*), sum(value), true FROM given GROUP BY target, site_id
