WITH productive AS (
    SELECT site_id, date::DATE AS forecast_date,
        min(date) AS first_output, max(date) + INTERVAL 15 MINUTE AS last_output
    FROM solar_values
    WHERE value > 0
    GROUP BY ALL
)
SELECT site_id, count(*) AS days,
    median((epoch(first_output - sunrise) + epoch(last_output - sunset)) / 7200) AS offset_hours,
    abs(offset_hours) > 0.75 AS is_suspect
FROM productive JOIN $sun_envelope USING (site_id, forecast_date)
WHERE sunrise IS NOT NULL AND sunset IS NOT NULL
GROUP BY site_id
HAVING days >= 7
