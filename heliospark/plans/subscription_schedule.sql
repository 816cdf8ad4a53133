WITH usable AS (
    SELECT * REPLACE (
        trim(lower(recipient), ' ') AS recipient, trim(lower(frequency), ' ') AS frequency)
    FROM subscriptions SEMI JOIN sites USING (site_id)
), run_dates AS (
    SELECT generate_series::DATE AS send_date
    FROM generate_series(DATE '2024-09-27', DATE '2024-11-12', INTERVAL 1 DAY)
)
SELECT site_id, recipient, frequency, send_date,
    min(subscription_id) AS subscription_id, count(*) AS sign_ups
FROM usable JOIN run_dates
    ON send_date BETWEEN coalesce(starts_on, send_date) AND coalesce(ends_on, send_date)
WHERE recipient <> '' AND CASE frequency
    WHEN 'daily' THEN true
    WHEN 'weekly' THEN isodow(send_date) = 1
    WHEN 'monthly' THEN day(send_date) = 1
END
GROUP BY site_id, recipient, frequency, send_date
