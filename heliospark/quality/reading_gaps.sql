WITH present AS (
    SELECT DISTINCT site_id, time_bucket(INTERVAL 15 MINUTE, date) AS slot FROM solar_values
), steps AS (
    SELECT *, lag(slot) OVER (PARTITION BY site_id ORDER BY slot) AS slot_before FROM present
)
SELECT site_id,
    slot_before + INTERVAL 15 MINUTE AS gap_start,
    slot - INTERVAL 15 MINUTE AS gap_end,
    date_diff('minute', slot_before, slot) // 15 - 1 AS missing_slots,
    gap_start >= TIMESTAMP '2024-10-11' AS refetchable
FROM steps
WHERE missing_slots > 0
