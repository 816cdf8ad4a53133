WITH outages AS $daylight_outages,
slots AS (
    SELECT DISTINCT site_id, unnest(generate_series(
        time_bucket(INTERVAL 15 MINUTE, outage_start), outage_end, INTERVAL 15 MINUTE)) AS slot
    FROM outages
), charged AS (
    SELECT site_id, (
        SELECT avg(value) FROM solar_values
        WHERE site_id = slots.site_id AND hour(date) = hour(slot) AND value > 0) AS usual_wh
    FROM slots
)
SELECT site_id, (SELECT count(*) FROM outages WHERE site_id = charged.site_id) AS outages,
    count(*) / 4 AS outage_hours, sum(usual_wh) AS lost_wh
FROM charged
GROUP BY site_id
