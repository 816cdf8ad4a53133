WITH addressed AS (
    SELECT DISTINCT site_id, feed, as_of, status, body,
        CASE feed
            WHEN 'five_day' THEN '/five_day/' || url_encode(nullif(location_key, ''))
            ELSE '/daily?lat=' || latitude::VARCHAR::DECIMAL(38, 4)
                || '&lon=' || longitude::VARCHAR::DECIMAL(38, 4)
        END AS request_path
    FROM payloads LEFT JOIN (sites LEFT JOIN site_locations USING (site_id)) USING (site_id)
    WHERE feed IN ('five_day', 'daily')
)
SELECT site_id, feed, as_of, request_path,
    CASE WHEN request_path IS NULL THEN 'no_address' WHEN status = 200 THEN 'fetched' ELSE 'failed'
    END AS outcome,
    if(request_path IS NULL, NULL, status) AS status,
    if(request_path IS NULL, NULL, sha256(body)) AS body_sha256
FROM addressed
