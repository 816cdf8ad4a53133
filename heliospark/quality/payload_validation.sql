WITH keys AS (
    SELECT site_id, feed, as_of, reading_time::VARCHAR AS key FROM $readings_extract
    UNION ALL SELECT site_id, 'five_day', as_of, left(the_date, 10) FROM $flatten_five_day
    UNION ALL SELECT site_id, 'daily', as_of, left(forecast_date, 10) FROM $flatten_daily
), counts AS (
    SELECT site_id, feed, as_of, count(*) AS found, count(*) - count(DISTINCT key) AS repeated
    FROM keys
    GROUP BY ALL
), delivered AS (
    SELECT site_id, feed, as_of, status, count(*) AS deliveries FROM payloads GROUP BY ALL
)
SELECT site_id, feed, as_of, deliveries,
    CASE WHEN status IS NULL THEN 'no_response' WHEN status <> 200 THEN 'bad_status'
        WHEN good.feed IS NULL THEN 'malformed' ELSE 'ok' END AS verdict,
    if(verdict = 'ok', coalesce(found, 0), NULL) AS row_count,
    if(verdict = 'ok', coalesce(repeated, 0), NULL) AS repeated_rows
FROM delivered
LEFT JOIN $well_formed_payloads AS good USING (site_id, feed, as_of)
LEFT JOIN counts USING (site_id, feed, as_of)
