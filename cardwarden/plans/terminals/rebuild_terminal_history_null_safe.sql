WITH days AS (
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
), numbered AS (
    SELECT
        *,
        step - row_number() OVER (
            PARTITION BY terminal_id, terminal_type, terminal_city, terminal_address ORDER BY step
        ) AS run
    FROM kept
    JOIN days USING (snapshot_dt)
), runs AS (
    SELECT
        terminal_id, terminal_type, terminal_city, terminal_address,
        min(midnight) AS effective_from, min(step) AS first_step, max(step) AS last_step
    FROM numbered
    GROUP BY terminal_id, terminal_type, terminal_city, terminal_address, run
)
SELECT
    row_number() OVER (ORDER BY effective_from, earlier.step IS NOT NULL, r.terminal_id) AS id,
    r.terminal_id, r.terminal_type, r.terminal_city, r.terminal_address, effective_from,
    coalesce(strftime(d.midnight - INTERVAL 1 SECOND, '%Y-%m-%d %H:%M:%S'), '2999-12-31 23:59:59') AS effective_to,
    CAST(d.step IS NOT NULL AND later.step IS NULL AS INTEGER) AS deleted_flg
FROM runs r
LEFT JOIN days d ON d.step = last_step + 1
LEFT JOIN numbered earlier ON earlier.terminal_id = r.terminal_id AND earlier.step = first_step - 1
LEFT JOIN numbered later ON later.terminal_id = r.terminal_id AND later.step = last_step + 1
