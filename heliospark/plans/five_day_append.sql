SELECT * FROM $conform_five_day
ANTI JOIN five_day_history USING (site_id, time_recorded)
