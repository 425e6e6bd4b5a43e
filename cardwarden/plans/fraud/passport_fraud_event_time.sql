WITH linked AS (
    SELECT
        t.*, CAST(trans_date AS DATE) AS trans_day, valid_to, client_id, passport_num AS passport, passport_valid_to,
        phone, last_name || ' ' || first_name || ' ' || patronymic AS fio
    FROM card_transactions t
    JOIN bank_cards USING (card_num)
    JOIN bank_accounts USING (account_num)
    JOIN bank_clients ON client_id = client
)
SELECT fio, passport, phone, trans_date AS event_dt
FROM linked
WHERE trans_day <= DATE '2024-02-26' AND (
    trans_day > passport_valid_to
    OR EXISTS (SELECT 1 FROM passport_blacklist WHERE passport_num = passport AND entry_dt::DATE <= trans_day)
)
