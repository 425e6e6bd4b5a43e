WITH placed AS (
    SELECT t.*, h.id AS version_id, terminal_type, terminal_city, terminal_address
    FROM (SELECT *, row_number() OVER () AS row_no FROM card_transactions) t
    LEFT JOIN terminal_history h
        ON terminal_id = terminal AND effective_from <= trans_date AND trans_date < effective_to + INTERVAL 1 SECOND
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY h.id DESC) = 1
), linked AS (
    SELECT
        t.*, CAST(trans_date AS DATE) AS trans_day, valid_to, client_id, passport_num AS passport, passport_valid_to,
        phone, last_name || ' ' || first_name || ' ' || patronymic AS fio
    FROM placed t
    JOIN bank_cards USING (card_num)
    JOIN bank_accounts USING (account_num)
    JOIN bank_clients ON client_id = client
), counted AS (
    SELECT terminal_city, terminal AS terminal_id, count(DISTINCT passport) AS passport_count, count(*) AS hit_count
    FROM linked
    WHERE terminal_city IS NOT NULL AND passport IN (SELECT passport_num FROM passport_blacklist)
    GROUP BY terminal_city, terminal
)
SELECT terminal_city, CAST(row_number() OVER in_city AS INTEGER) AS city_rank, terminal_id, passport_count, hit_count
FROM counted
WINDOW in_city AS (PARTITION BY terminal_city ORDER BY passport_count DESC, hit_count DESC, terminal_id)
QUALIFY city_rank <= 3
