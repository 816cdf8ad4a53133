SELECT * FROM $conform_daily
ANTI JOIN daily_history USING (site_id, time_recorded)
