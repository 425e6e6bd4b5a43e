WITH sequenced AS (
    SELECT
        id,
        max(effective_to) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_to,
        lag(deleted_flg) OVER in_order AS previous_flag
    FROM terminal_history
    WHERE terminal_id IS NOT NULL AND effective_from <= effective_to
    WINDOW in_order AS (PARTITION BY terminal_id ORDER BY effective_from, id)
)
SELECT
    id,
    terminal_id,
    effective_from,
    CASE
        WHEN terminal_id IS NULL THEN 'null_key'
        WHEN effective_to < effective_from THEN 'inverted'
        WHEN effective_from <= covered_to THEN 'overlap'
        WHEN effective_from > covered_to + INTERVAL 1 SECOND AND previous_flag <> 1 THEN 'gap'
    END AS problem
FROM terminal_history
LEFT JOIN sequenced USING (id)
WHERE problem IS NOT NULL
