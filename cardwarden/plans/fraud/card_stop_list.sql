WITH held AS (
    SELECT
        card_num, account_num, valid_to, passport_num, passport_valid_to, phone,
        last_name || ' ' || first_name || ' ' || patronymic AS fio
    FROM bank_cards
    JOIN bank_accounts USING (account_num)
    LEFT JOIN bank_clients ON client_id = client
)
SELECT card_num, 'account' AS event_type, account_num, passport_num, fio, phone
FROM held
WHERE valid_to < DATE '2024-02-26'
UNION ALL
SELECT card_num, 'passport', account_num, passport_num, fio, phone
FROM held
WHERE passport_valid_to < DATE '2024-02-26'
    OR passport_valid_to IS NOT NULL AND passport_num IN (SELECT passport_num FROM passport_blacklist)
