SELECT site_id, feed, as_of, line_no,
    TRY_CAST(date AS TIMESTAMP) AS reading_time, TRY_CAST(value AS DOUBLE) AS value
FROM $body_lines
SEMI JOIN $well_formed_payloads USING (site_id, feed, as_of)
WHERE line_no > 0
