WITH linked AS (
    SELECT
        t.*, CAST(trans_date AS DATE) AS trans_day, valid_to, client_id, passport_num AS passport, passport_valid_to,
        phone, last_name || ' ' || first_name || ' ' || patronymic AS fio
    FROM card_transactions t
    JOIN bank_cards USING (card_num)
    JOIN bank_accounts USING (account_num)
    JOIN bank_clients ON client_id = client
), hits AS (
    SELECT *, 'account' AS event_type FROM linked WHERE valid_to < trans_day AND trans_day <= DATE '2024-02-26'
)
SELECT trans_date AS event_dt, passport, fio, phone, event_type, TIMESTAMP '2024-02-26 23:59:59' AS report_dt
FROM hits h
WHERE trans_date = (SELECT min(trans_date) FROM hits WHERE passport = h.passport AND event_type = h.event_type)
