WITH metered AS (
    SELECT site_id, time_bucket(INTERVAL 15 MINUTE, date) AS slot, sum(value) AS wh
    FROM solar_values WHERE value IS NOT NULL GROUP BY ALL
), implied AS (
    SELECT site_id, time_bucket(INTERVAL 15 MINUTE, time_recorded) AS slot, avg(watts) * 0.25 AS wh
    FROM solar_power_values WHERE watts IS NOT NULL GROUP BY ALL
)
SELECT site_id, slot::DATE AS day, count(*) AS slots,
    sum(metered.wh) AS metered_wh,
    sum(implied.wh) AS implied_wh,
    if(metered_wh > 0, implied_wh / metered_wh, NULL) AS ratio,
    coalesce(ratio < 0.95 OR ratio > 1.05, false) AS is_mismatch
FROM metered JOIN implied USING (site_id, slot)
GROUP BY site_id, day
