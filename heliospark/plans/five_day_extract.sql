SELECT * FROM $flatten_five_day
