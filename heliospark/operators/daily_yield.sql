SELECT *, energy_wh / peak_kw AS site_yield
FROM $daily_energy JOIN sites USING (site_id)
WHERE peak_kw > 0
