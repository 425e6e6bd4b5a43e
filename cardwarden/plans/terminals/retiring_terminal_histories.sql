WITH marked AS (
    SELECT
        *,
        (SELECT CAST(min(snapshot_dt) AS TIMESTAMP) FROM terminal_snapshots) AS midnight,
        effective_to = TIMESTAMP '2999-12-31 23:59:59' AS is_open
    FROM terminal_history
    WHERE terminal_id IS NOT NULL
)
SELECT * EXCLUDE (midnight, is_open) REPLACE (
    strftime(if(is_open, midnight - INTERVAL 1 SECOND, effective_to), '%Y-%m-%d %H:%M:%S') AS effective_to,
    if(is_open, 1, deleted_flg) AS deleted_flg
)
FROM marked m
WHERE midnight IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM terminal_snapshots WHERE terminal_id = m.terminal_id AND snapshot_dt = midnight)
QUALIFY bool_or(is_open) OVER (PARTITION BY terminal_id)
