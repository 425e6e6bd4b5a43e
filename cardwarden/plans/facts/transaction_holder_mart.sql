SELECT
    trans_id, trans_date, amt, t.card_num, batch_dt, a.account_num, valid_to, client_id, passport_num,
    last_name || ' ' || first_name || ' ' || patronymic AS fio,
    CASE
        WHEN c.card_num IS NULL THEN 'no_card'
        WHEN a.account_num IS NULL THEN 'no_account'
        WHEN client_id IS NULL THEN 'no_client'
        ELSE 'linked'
    END AS link_status
FROM card_transactions t
LEFT JOIN bank_cards c ON c.card_num = t.card_num
LEFT JOIN bank_accounts a ON a.account_num = c.account_num
LEFT JOIN bank_clients ON client_id = a.client
