SELECT feed, date_trunc('hour', as_of) AS hour_start, count(*) AS responses,
    count(*) FILTER (status = 200) AS succeeded,
    count(*) FILTER (status = 429) AS rate_limited,
    count(*) FILTER (status IS NULL OR status NOT IN (200, 429)) AS other_failures,
    sum(coalesce(strlen(body), 0))::BIGINT AS body_bytes
FROM (SELECT DISTINCT * FROM payloads)
GROUP BY ALL
