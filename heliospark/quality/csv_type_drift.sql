WITH files AS (
    SELECT site_id, feed, as_of,
        count(*) - 1 AS data_lines,
        count(*) FILTER (coalesce(value, '') = '') AS empty_values,
        ['empty', 'integer', 'double', 'string'][max(CASE
            WHEN line_no = 0 OR coalesce(value, '') = '' THEN 1
            WHEN regexp_full_match(value, '-?[0-9]+') THEN 2
            WHEN regexp_full_match(value, '-?[0-9]+\.[0-9]+') THEN 3
            ELSE 4 END)] AS value_type
    FROM $body_lines
    GROUP BY site_id, feed, as_of
    HAVING bool_or(line_no = 0 AND date = 'date' AND value = 'value')
)
SELECT *,
    coalesce(value_type <> lag(value_type) OVER (PARTITION BY site_id, feed ORDER BY as_of), false)
        AS drifted
FROM files
