WITH responses AS (SELECT DISTINCT site_id, feed, as_of, status FROM payloads),
successes AS (
    SELECT site_id, feed, as_of AS silent_from,
        lead(as_of) OVER (PARTITION BY site_id, feed ORDER BY as_of) AS resumed_at
    FROM responses
    WHERE status = 200
)
SELECT *, (
    SELECT count(*) FROM responses
    WHERE site_id = silence.site_id AND feed = silence.feed AND status IS DISTINCT FROM 200
        AND as_of > silent_from AND (resumed_at IS NULL OR as_of < resumed_at)
) AS failed_attempts
FROM successes AS silence
WHERE coalesce(resumed_at, (SELECT max(as_of) FROM payloads)) > silent_from + INTERVAL 12 HOUR
