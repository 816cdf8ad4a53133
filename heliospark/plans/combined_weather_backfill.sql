WITH five_day_rows AS (SELECT *, time_recorded AS arrived FROM five_day_history),
daily_rows AS (SELECT *, time_recorded AS arrived FROM daily_history)
SELECT * FROM $replayed_refreshes
