WITH placed AS (
    SELECT t.*, h.id AS version_id, terminal_type, terminal_city, terminal_address
    FROM (SELECT *, row_number() OVER () AS row_no FROM card_transactions) t
    LEFT JOIN terminal_history h
        ON terminal_id = terminal AND effective_from <= trans_date AND trans_date < effective_to + INTERVAL 1 SECOND
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY h.id DESC) = 1
), sightings AS (
    SELECT DISTINCT card_num, trans_date AS event_dt, terminal_city AS city
    FROM placed
    WHERE card_num IS NOT NULL AND terminal_city IS NOT NULL
)
SELECT *, lag(event_dt) OVER in_time AS previous_dt, lag(city) OVER in_time AS previous_city
FROM sightings
WINDOW in_time AS (PARTITION BY card_num ORDER BY event_dt, city)
QUALIFY city <> previous_city AND event_dt <= previous_dt + INTERVAL 3600 SECONDS
