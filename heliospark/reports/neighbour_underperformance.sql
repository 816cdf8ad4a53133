SELECT own.site_id, day, own.site_yield,
    count(*) AS neighbours,
    median(other.site_yield) AS median_yield,
    own.site_yield < 0.6 * median_yield AS is_weak
FROM $daily_yield AS own JOIN $daily_yield AS other USING (day)
WHERE own.site_id <> other.site_id AND 15 >= 2 * 6371 * asin(sqrt(
    sin(radians(own.latitude - other.latitude) / 2) ^ 2
    + cos(radians(own.latitude)) * cos(radians(other.latitude))
        * sin(radians(own.longitude - other.longitude) / 2) ^ 2))
GROUP BY own.site_id, day, own.site_yield
HAVING neighbours >= 3
