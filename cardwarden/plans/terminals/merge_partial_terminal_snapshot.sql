WITH kept AS (
    SELECT *
    FROM terminal_snapshots
    WHERE terminal_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_dt, terminal_id
        ORDER BY terminal_type DESC NULLS LAST, terminal_city DESC NULLS LAST, terminal_address DESC NULLS LAST
    ) = 1
), listed AS (
    SELECT * FROM kept WHERE snapshot_dt = (SELECT min(snapshot_dt) FROM terminal_snapshots)
), still_open AS (
    SELECT * FROM terminal_history WHERE terminal_id IS NOT NULL AND effective_to = TIMESTAMP '2999-12-31 23:59:59'
), differences AS (
    SELECT terminal_id, terminal_type, terminal_city, terminal_address, 'new' AS change_type
    FROM listed
    WHERE terminal_id NOT IN (SELECT terminal_id FROM still_open)
    UNION ALL
    SELECT terminal_id, terminal_type, terminal_city, terminal_address, 'changed'
    FROM listed s
    WHERE EXISTS (
        SELECT 1
        FROM still_open o
        WHERE o.terminal_id = s.terminal_id AND (
            o.terminal_type <> s.terminal_type
            OR o.terminal_city <> s.terminal_city
            OR o.terminal_address <> s.terminal_address
        )
    )
), changes AS (
    SELECT *, (SELECT CAST(min(snapshot_dt) AS TIMESTAMP) FROM terminal_snapshots) AS midnight FROM differences
), merged AS (
    SELECT h.* REPLACE (coalesce(midnight - INTERVAL 1 SECOND, effective_to) AS effective_to)
    FROM terminal_history h
    LEFT JOIN changes c ON c.terminal_id = h.terminal_id AND h.effective_to = TIMESTAMP '2999-12-31 23:59:59'
    UNION ALL
    SELECT
        (SELECT coalesce(max(id), 0) FROM terminal_history)
        + row_number() OVER (ORDER BY change_type DESC, terminal_id),
        terminal_id, terminal_type, terminal_city, terminal_address, midnight, TIMESTAMP '2999-12-31 23:59:59', 0
    FROM changes
)
SELECT * REPLACE (strftime(effective_to, '%Y-%m-%d %H:%M:%S') AS effective_to) FROM merged
