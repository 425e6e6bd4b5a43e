WITH deadlines AS (
    SELECT
        account_num, client_id, phone,
        unnest(['account', 'passport']) AS event_type, unnest([valid_to, passport_valid_to]) AS last_valid_dt
    FROM bank_accounts
    LEFT JOIN bank_clients ON client_id = client
)
SELECT
    account_num, event_type, last_valid_dt, CAST(last_valid_dt - DATE '2024-02-26' AS INTEGER) AS days_left,
    client_id, phone, count(batch_dt) AS row_count, max(trans_date) AS last_used_dt
FROM deadlines
LEFT JOIN bank_cards USING (account_num)
LEFT JOIN card_transactions USING (card_num)
WHERE last_valid_dt BETWEEN DATE '2024-02-26' AND DATE '2024-03-26'
GROUP BY account_num, event_type, last_valid_dt, client_id, phone
