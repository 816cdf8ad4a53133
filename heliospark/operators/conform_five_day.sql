SELECT site_id, as_of AS time_recorded, TRY_CAST(left(the_date, 10) AS DATE) AS the_date,
    min_temp, max_temp, day_phrase, day_precip,
    coalesce(day_precip_type, '') AS day_precip_type,
    coalesce(day_precip_intensity, '') AS day_precip_intensity
FROM raw_five_day JOIN $staged_pull_validation USING (site_id, as_of)
WHERE feed = 'five_day' AND bad_rows = 0
