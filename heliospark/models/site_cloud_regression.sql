SELECT site_id, count(*) AS days,
    regr_intercept(energy_wh, cloud_pct) AS intercept,
    regr_slope(energy_wh, cloud_pct) AS slope,
    if(count(DISTINCT energy_wh) > 1, corr(energy_wh, cloud_pct) ^ 2, NULL) AS r_squared
FROM $daily_energy JOIN $cloud_cover USING (site_id, day)
GROUP BY site_id
HAVING days >= 7 AND count(DISTINCT cloud_pct) > 1
