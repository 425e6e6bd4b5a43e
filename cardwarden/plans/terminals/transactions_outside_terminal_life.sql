WITH placed AS (
    SELECT t.*, h.id AS version_id, terminal_type, terminal_city, terminal_address
    FROM (SELECT *, row_number() OVER () AS row_no FROM card_transactions) t
    LEFT JOIN terminal_history h
        ON terminal_id = terminal AND effective_from <= trans_date AND trans_date < effective_to + INTERVAL 1 SECOND
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY h.id DESC) = 1
), uncovered AS (
    SELECT
        terminal_id,
        trans_date,
        amt,
        CASE
            WHEN bool_and(effective_from > trans_date) THEN 'before_first'
            WHEN bool_or(effective_from > trans_date) THEN 'between'
            ELSE 'after_last'
        END AS phase
    FROM placed
    JOIN terminal_history ON terminal_id = terminal
    WHERE version_id IS NULL AND trans_date IS NOT NULL
    GROUP BY row_no, terminal_id, trans_date, amt
)
SELECT
    terminal_id, phase, count(*) AS row_count, CAST(sum(amt) AS DECIMAL(20, 2)) AS amt_total,
    min(trans_date) AS first_dt, max(trans_date) AS last_dt
FROM uncovered
GROUP BY terminal_id, phase
