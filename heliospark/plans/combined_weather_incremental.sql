WITH early_five_day AS (
    SELECT * FROM main.five_day_history WHERE time_recorded < TIMESTAMP '2024-11-04'
), early_daily AS (
    SELECT * FROM main.daily_history WHERE time_recorded < TIMESTAMP '2024-11-04'
), after_first AS (
    WITH five_day_history AS (FROM early_five_day), daily_history AS (FROM early_daily)
    SELECT * FROM $combined_weather
), after_second AS (
    WITH daily_history AS (FROM early_daily)
    SELECT * FROM after_first
    UNION ALL
    SELECT * FROM $combined_weather ANTI JOIN after_first USING (site_id, time_recorded)
)
SELECT * FROM after_second
UNION ALL
SELECT * FROM $combined_weather ANTI JOIN after_second USING (site_id, time_recorded)
