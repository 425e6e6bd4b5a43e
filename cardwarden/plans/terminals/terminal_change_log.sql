WITH kept AS (
    SELECT *
    FROM terminal_snapshots
    WHERE terminal_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_dt, terminal_id
        ORDER BY terminal_type DESC NULLS LAST, terminal_city DESC NULLS LAST, terminal_address DESC NULLS LAST
    ) = 1
), cells AS (
    SELECT
        terminal_id,
        snapshot_dt,
        unnest(['terminal_type', 'terminal_city', 'terminal_address']) AS attribute,
        unnest([terminal_type, terminal_city, terminal_address]) AS new_value
    FROM kept
), compared AS (
    SELECT
        terminal_id, snapshot_dt, attribute,
        lag(snapshot_dt) OVER by_day AS previous_dt, lag(new_value) OVER by_day AS old_value, new_value
    FROM cells
    WINDOW by_day AS (PARTITION BY terminal_id, attribute ORDER BY snapshot_dt)
)
SELECT *, old_value IS NULL OR new_value IS NULL AS involves_null
FROM compared
WHERE previous_dt IS NOT NULL AND old_value IS DISTINCT FROM new_value
