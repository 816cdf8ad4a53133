WITH staged AS (
    SELECT 'energy' AS feed, site_id, as_of, [date] AS times, date AS key FROM raw_solar_energy
    UNION ALL
    SELECT 'power', site_id, as_of, [date], date FROM raw_solar_power
    UNION ALL
    SELECT 'five_day', site_id, as_of, [left(the_date, 10) || ' 00:00:00'], left(the_date, 10)
    FROM raw_five_day
    UNION ALL
    SELECT 'daily', site_id, as_of, [forecast_date, sunrise, sunset], left(forecast_date, 10)
    FROM raw_daily
), checked AS (
    SELECT *, list_transform(times, lambda text: text IS DISTINCT FROM
        strftime(try_strptime(text, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')) AS is_bad
    FROM staged
)
SELECT feed, site_id, as_of,
    count(*) AS row_count,
    count(*) - count(key) AS null_keys,
    count(*) FILTER (list_bool_or(is_bad)) AS bad_rows,
    count(key) FILTER (NOT is_bad[1]) - count(DISTINCT key) FILTER (NOT is_bad[1]) AS repeated_keys,
    null_keys + bad_rows + repeated_keys = 0 AS is_clean
FROM checked
GROUP BY feed, site_id, as_of
