WITH runs AS (
    SELECT site_id, unnest([DATE '2024-11-10', DATE '2024-11-11', DATE '2024-11-12']) AS run_date
    FROM sites
)
SELECT site_id, run_date, 'energy' AS feed,
    (run_date - 30)::VARCHAR AS window_start,
    run_date::VARCHAR AS window_end,
    format('/site/{}/energy?timeUnit=QUARTER_OF_AN_HOUR&endDate={}&startDate={}&format=csv',
        site_id, window_end, window_start) AS request_path
FROM runs
UNION ALL
SELECT site_id, run_date, 'power',
    (run_date - 26) || ' 00:00:00' AS window_start,
    (run_date + 1) || ' 11:59:59' AS window_end,
    format('/site/{}/power?endTime={}&startTime={}&format=csv', site_id, window_end, window_start)
FROM runs
