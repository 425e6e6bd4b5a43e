WITH linked AS (
    SELECT
        t.*, CAST(trans_date AS DATE) AS trans_day, valid_to, client_id, passport_num AS passport, passport_valid_to,
        phone, last_name || ' ' || first_name || ' ' || patronymic AS fio
    FROM card_transactions t
    JOIN bank_cards USING (card_num)
    JOIN bank_accounts USING (account_num)
    JOIN bank_clients ON client_id = client
), listed AS (
    SELECT passport_num AS passport, min(batch_dt) AS listed_dt FROM passport_blacklist GROUP BY passport_num
)
SELECT trans_id, trans_date, amt, card_num, passport, greatest(batch_dt, listed_dt) AS known_dt
FROM linked
JOIN listed USING (passport)
WHERE passport_valid_to IS NOT NULL
