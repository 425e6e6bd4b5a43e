SELECT
    'cards' AS dimension, card_num AS key_value, account_num AS refers_to, CAST(NULL AS DATE) AS valid_to,
    create_dt, update_dt
FROM bank_cards
UNION ALL
SELECT 'accounts', account_num, client, valid_to, create_dt, update_dt FROM bank_accounts
UNION ALL
SELECT 'clients', client_id, passport_num, passport_valid_to, create_dt, update_dt FROM bank_clients
