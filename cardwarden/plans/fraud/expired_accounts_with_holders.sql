SELECT account_num, passport_num, phone, last_name || ' ' || first_name || ' ' || patronymic AS fio, valid_to
FROM bank_accounts
LEFT JOIN bank_clients ON client_id = client
WHERE valid_to < DATE '2024-02-26'
