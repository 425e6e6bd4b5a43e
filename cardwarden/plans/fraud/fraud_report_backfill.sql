WITH linked AS (
    SELECT
        t.*, CAST(trans_date AS DATE) AS trans_day, valid_to, client_id, passport_num AS passport, passport_valid_to,
        phone, last_name || ' ' || first_name || ' ' || patronymic AS fio
    FROM card_transactions t
    JOIN bank_cards USING (card_num)
    JOIN bank_accounts USING (account_num)
    JOIN bank_clients ON client_id = client
), days AS (
    SELECT DISTINCT batch_dt AS business_dt FROM card_transactions
), screened AS (
    SELECT * FROM linked JOIN days ON batch_dt <= business_dt
), hits AS (
    SELECT *, 'account' AS event_type FROM screened WHERE valid_to < business_dt
    UNION ALL
    SELECT *, 'passport'
    FROM screened
    WHERE passport_valid_to < business_dt OR passport_valid_to IS NOT NULL AND EXISTS (
        SELECT 1 FROM passport_blacklist b WHERE b.passport_num = passport AND b.batch_dt <= business_dt
    )
)
SELECT trans_date AS event_dt, passport, fio, phone, event_type, business_dt + TIME '23:59:59' AS report_dt
FROM hits
WHERE passport IS NOT NULL
QUALIFY trans_date = min(trans_date) OVER (PARTITION BY business_dt, event_type, passport)
