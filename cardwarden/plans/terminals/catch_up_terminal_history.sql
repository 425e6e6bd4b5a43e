-- Merges the snapshots one after the other; each step of the recursion holds the whole history.
WITH RECURSIVE initial AS (
    SELECT * FROM terminal_history
), days AS (
    SELECT snapshot_dt, CAST(snapshot_dt AS TIMESTAMP) AS midnight, row_number() OVER (ORDER BY snapshot_dt) AS step
    FROM terminal_snapshots
    GROUP BY snapshot_dt
), kept AS (
    SELECT *
    FROM terminal_snapshots
    WHERE terminal_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_dt, terminal_id
        ORDER BY terminal_type DESC NULLS LAST, terminal_city DESC NULLS LAST, terminal_address DESC NULLS LAST
    ) = 1
), states AS (
    SELECT CAST(0 AS BIGINT) AS step, false AS supersedes, * FROM (
        -- The blank row keeps the recursion going while the history is empty.
        SELECT * FROM initial UNION ALL BY NAME SELECT CAST(NULL AS BIGINT) AS id
    )
    UNION ALL (
        WITH compared AS (
            SELECT
                v.* REPLACE (d.step AS step),
                d.midnight,
                v.terminal_id IS NOT NULL AND v.effective_to = TIMESTAMP '2999-12-31 23:59:59' AS is_open,
                is_open AND s.terminal_id IS NULL AS is_deleted,
                is_open AND coalesce(
                    v.terminal_type <> s.terminal_type
                    OR v.terminal_city <> s.terminal_city
                    OR v.terminal_address <> s.terminal_address,
                    false
                ) AS differs
            FROM states v
            JOIN days d ON d.step = v.step + 1
            LEFT JOIN kept s ON s.snapshot_dt = d.snapshot_dt AND s.terminal_id = v.terminal_id
        )
        SELECT * EXCLUDE (midnight, is_open, is_deleted, differs) REPLACE (
            CASE
                WHEN is_deleted OR is_open AND bool_or(differs) OVER (PARTITION BY terminal_id)
                THEN midnight - INTERVAL 1 SECOND
                ELSE effective_to
            END AS effective_to,
            if(is_deleted, 1, deleted_flg) AS deleted_flg
        )
        FROM compared
        UNION ALL
        SELECT
            step, terminal_id IN (SELECT terminal_id FROM compared WHERE differs), NULL,
            terminal_id, terminal_type, terminal_city, terminal_address, midnight, TIMESTAMP '2999-12-31 23:59:59', 0
        FROM kept
        JOIN days USING (snapshot_dt)
        WHERE step = (SELECT max(step) FROM compared) AND (
            terminal_id IN (SELECT terminal_id FROM compared WHERE differs)
            OR terminal_id NOT IN (SELECT terminal_id FROM compared WHERE is_open)
        )
    )
)
SELECT * EXCLUDE (step, supersedes) REPLACE (
    coalesce(
        id,
        (SELECT coalesce(max(id), 0) FROM initial)
        + row_number() OVER (PARTITION BY id IS NULL ORDER BY effective_from, supersedes, terminal_id)
    ) AS id,
    strftime(effective_to, '%Y-%m-%d %H:%M:%S') AS effective_to
)
FROM states
WHERE step = (SELECT count(*) FROM days) AND effective_from IS NOT NULL
