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
    UNION ALL
    SELECT terminal_id, terminal_type, terminal_city, terminal_address, 'deleted'
    FROM still_open
    WHERE terminal_id NOT IN (SELECT terminal_id FROM listed) AND EXISTS (SELECT 1 FROM terminal_snapshots)
    QUALIFY id = max(id) OVER (PARTITION BY terminal_id)
)
SELECT * FROM differences
