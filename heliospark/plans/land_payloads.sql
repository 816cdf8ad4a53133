SELECT DISTINCT site_id, feed, as_of, load_id, status,
    strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM payloads
