WITH linked AS (
    SELECT
        t.*, CAST(trans_date AS DATE) AS trans_day, valid_to, client_id, passport_num AS passport, passport_valid_to,
        phone, last_name || ' ' || first_name || ' ' || patronymic AS fio
    FROM card_transactions t
    JOIN bank_cards USING (card_num)
    JOIN bank_accounts USING (account_num)
    JOIN bank_clients ON client_id = client
), days AS (
    SELECT unnest([DATE '2024-02-25', DATE '2024-02-26']) AS business_dt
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
), findings AS (
    SELECT business_dt, event_type, passport, min(trans_date) AS event_dt
    FROM hits
    WHERE passport IS NOT NULL AND trans_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    event_type,
    passport,
    if(yesterday.event_dt IS NULL, 'new', 'earlier') AS change_type,
    today.event_dt,
    yesterday.event_dt AS previous_event_dt
FROM (SELECT * FROM findings WHERE business_dt = DATE '2024-02-26') today
LEFT JOIN (SELECT * FROM findings WHERE business_dt = DATE '2024-02-25') yesterday USING (event_type, passport)
WHERE today.event_dt IS DISTINCT FROM yesterday.event_dt
