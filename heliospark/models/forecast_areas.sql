WITH RECURSIVE links AS (
    SELECT one.site_id AS a, other.site_id AS b
    FROM sites AS one JOIN sites AS other ON 3 >= 2 * 6371 * asin(sqrt(
        sin(radians(one.latitude - other.latitude) / 2) ^ 2
        + cos(radians(one.latitude)) * cos(radians(other.latitude))
            * sin(radians(one.longitude - other.longitude) / 2) ^ 2))
), reached (site_id, other) AS (
    SELECT site_id, site_id FROM sites
    UNION
    SELECT site_id, b FROM reached JOIN links ON a = other
)
SELECT site_id, min(other) AS area_id, count(*) AS area_sites FROM reached GROUP BY site_id
