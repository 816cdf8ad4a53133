WITH months AS (
    SELECT timezone, date_trunc('month', day)::DATE AS month, site_id,
        sum(energy_wh) AS energy_wh, count(*) AS days,
        sum(energy_wh) / (peak_kw * count(*)) AS daily_yield
    FROM $daily_yield
    WHERE timezone IS NOT NULL
    GROUP BY timezone, month, site_id, peak_kw
)
SELECT timezone, month,
    row_number() OVER (PARTITION BY timezone, month ORDER BY round(daily_yield, 9) DESC, site_id)
        ::INTEGER AS place,
    site_id, energy_wh, days, daily_yield
FROM months
QUALIFY place <= 10
