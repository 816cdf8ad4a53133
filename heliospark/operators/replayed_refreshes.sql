-- Every refresh computed in full, each snapshot kept from the first that yields it. The enclosing
-- statement gives "five_day_rows" and "daily_rows", each row with the time that it "arrived".
WITH refreshes AS (
    SELECT site_id, arrived AS refreshed_at FROM five_day_rows
    UNION SELECT site_id, arrived FROM daily_rows
), newest AS (
    SELECT * FROM five_day_rows JOIN refreshes USING (site_id)
    WHERE arrived <= refreshed_at
    QUALIFY time_recorded = max(time_recorded) OVER (PARTITION BY site_id, refreshed_at, the_date)
), sun AS (
    SELECT site_id, refreshed_at, forecast_date AS the_date,
        min(sunrise) AS sunrise, max(sunset) AS sunset
    FROM daily_rows JOIN refreshes USING (site_id)
    WHERE arrived <= refreshed_at
    GROUP BY ALL
)
SELECT site_id, time_recorded, the_date,
    round(min_temp)::BIGINT AS min_temp, round(max_temp)::BIGINT AS max_temp,
    day_phrase, day_precip, day_precip_type, day_precip_intensity,
    sunrise, sunset, epoch(sunset - sunrise) / 3600 AS daylight
FROM newest JOIN sun USING (site_id, refreshed_at, the_date)
QUALIFY refreshed_at = min(refreshed_at) OVER (PARTITION BY site_id, time_recorded)
