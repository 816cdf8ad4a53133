-- The responses with status 200 and a body of their feed's form; forecasts come with their JSON.
WITH documents AS (
    SELECT DISTINCT site_id, feed, as_of, TRY_CAST(body AS JSON) AS doc
    FROM payloads
    WHERE status = 200
)
SELECT site_id, feed, as_of, NULL::JSON AS doc
FROM $body_lines
GROUP BY site_id, feed, as_of
HAVING bool_and(coalesce(
    CASE WHEN line_no = 0 THEN date = 'date' AND value = 'value'
    ELSE strftime(try_strptime(date, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = date
        AND regexp_full_match(value, '([-+]?(\d+\.?\d*|\.\d+))?') END,
    false))
UNION ALL
SELECT * FROM documents
WHERE feed = 'five_day' AND json_type(doc, '/DailyForecasts') = 'ARRAY'
    AND len(list_filter(json_extract(doc, '$.DailyForecasts[*]'), lambda day: NOT coalesce(
        json_type(day, '/Date') = 'VARCHAR'
        AND TRY_CAST(left(day ->> '/Date', 10) AS DATE)::VARCHAR = left(day ->> '/Date', 10)
        AND json_type(day, '/Temperature/Minimum/Value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND json_type(day, '/Temperature/Maximum/Value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND json_type(day, '/Day/IconPhrase') <> 'NULL'
        AND json_type(day, '/Day/HasPrecipitation') = 'BOOLEAN',
        false))) = 0
UNION ALL
SELECT * FROM documents
WHERE feed = 'daily' AND json_type(doc, '/daily') = 'ARRAY'
    AND json_type(doc, '/timezone') <> 'NULL'
    AND json_type(doc, '/timezone_offset') LIKE '%BIGINT'
    AND len(list_filter(json_extract(doc, '$.daily[*]'), lambda day: NOT coalesce(
        json_type(day, '/dt') LIKE '%BIGINT'
        AND json_type(day, '/sunrise') LIKE '%BIGINT'
        AND json_type(day, '/sunset') LIKE '%BIGINT'
        AND json_type(day, '/clouds') LIKE '%BIGINT'
        AND json_type(day, '/temp/min') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND json_type(day, '/temp/max') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND coalesce(json_type(day, '/rain'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        AND coalesce(json_type(day, '/snow'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        AND json_type(day, '/weather') = 'ARRAY'
        AND list_count(day ->> '$.weather[*].main') = json_array_length(day, '/weather')
        AND list_count(day ->> '$.weather[*].description') = json_array_length(day, '/weather'),
        false))) = 0
