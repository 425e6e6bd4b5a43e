WITH variants AS (
    SELECT 'terminal_snapshots' AS source_table, snapshot_dt AS batch_dt, terminal_id AS key_value, copies
    FROM (SELECT *, count(*) AS copies FROM terminal_snapshots GROUP BY ALL)
    UNION ALL
    SELECT 'passport_blacklist', batch_dt, passport_num, copies
    FROM (SELECT *, count(*) AS copies FROM passport_blacklist GROUP BY ALL)
    UNION ALL
    SELECT 'card_transactions', batch_dt, trans_id, copies
    FROM (SELECT *, count(*) AS copies FROM card_transactions GROUP BY ALL)
)
SELECT source_table, batch_dt, key_value, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM variants
WHERE key_value IS NOT NULL
GROUP BY source_table, batch_dt, key_value
HAVING sum(copies) > 1
