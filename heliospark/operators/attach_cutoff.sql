WITH pulled AS $loggable_readings
SELECT site_id, time_inserted AS as_of, cutoff FROM $pull_cutoffs
