WITH linked AS (
    SELECT
        t.*, CAST(trans_date AS DATE) AS trans_day, valid_to, client_id, passport_num AS passport, passport_valid_to,
        phone, last_name || ' ' || first_name || ' ' || patronymic AS fio
    FROM card_transactions t
    JOIN bank_cards USING (card_num)
    JOIN bank_accounts USING (account_num)
    JOIN bank_clients ON client_id = client
), hits AS (
    SELECT passport, trans_date, min(trans_date) OVER (PARTITION BY passport) AS event_dt
    FROM linked
    WHERE valid_to < DATE '2024-02-26' AND passport IS NOT NULL AND trans_date IS NOT NULL
)
SELECT passport, event_dt, count(*) FILTER (WHERE trans_date = event_dt) AS tied_count, count(*) AS hit_count
FROM hits
GROUP BY passport, event_dt
