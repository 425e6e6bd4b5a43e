WITH restored AS (
    SELECT * REPLACE (
        if(effective_to >= TIMESTAMP '2024-01-31 23:59:59', TIMESTAMP '2999-12-31 23:59:59', effective_to)
            AS effective_to,
        if(effective_to >= TIMESTAMP '2024-01-31 23:59:59', 0, deleted_flg) AS deleted_flg
    )
    FROM terminal_history
    WHERE effective_from <= TIMESTAMP '2024-01-31 23:59:59'
)
SELECT * REPLACE (strftime(effective_to, '%Y-%m-%d %H:%M:%S') AS effective_to) FROM restored
