WITH pulled AS $loggable_readings
SELECT * FROM $lookback_filter
