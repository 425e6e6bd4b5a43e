SELECT
    passport_num,
    min(entry_dt) AS first_entry_dt,
    max(entry_dt) AS last_entry_dt,
    min(batch_dt) AS first_batch_dt,
    max(batch_dt) AS last_batch_dt
FROM passport_blacklist
WHERE passport_num IS NOT NULL
GROUP BY passport_num
