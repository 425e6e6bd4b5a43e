WITH placed AS (
    SELECT t.*, h.id AS version_id, terminal_type, terminal_city, terminal_address
    FROM (SELECT *, row_number() OVER () AS row_no FROM card_transactions) t
    LEFT JOIN terminal_history h
        ON terminal_id = terminal AND effective_from <= trans_date AND trans_date < effective_to + INTERVAL 1 SECOND
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY h.id DESC) = 1
)
SELECT trans_id, trans_date, amt, card_num, terminal, version_id, terminal_type, terminal_city, terminal_address
FROM placed
