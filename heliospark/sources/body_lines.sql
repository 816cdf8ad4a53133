-- The first two fields of every non-empty line of the readings responses; the header is line 0.
WITH bodies AS (
    SELECT DISTINCT site_id, feed, as_of,
        list_filter(regexp_split_to_array(body, '\r?\n'), lambda line: line <> '') AS lines
    FROM payloads
    WHERE feed IN ('energy', 'power') AND status = 200
), lines AS (
    SELECT site_id, feed, as_of, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no
    FROM bodies
)
SELECT site_id, feed, as_of, line_no::INTEGER AS line_no,
    regexp_replace(string_split(line, ',')[1], '^"(.*)"$', '\1') AS date,
    regexp_replace(string_split(line, ',')[2], '^"(.*)"$', '\1') AS value
FROM lines
