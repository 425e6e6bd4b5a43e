WITH unmatched (relationship, missing_value) AS (
    SELECT 'transaction_card', c.card_num
    FROM card_transactions c ANTI JOIN bank_cards p ON p.card_num = c.card_num
    UNION ALL
    SELECT 'transaction_terminal', c.terminal
    FROM card_transactions c ANTI JOIN terminal_history p ON p.terminal_id = c.terminal
    UNION ALL
    SELECT 'card_account', c.account_num
    FROM bank_cards c ANTI JOIN bank_accounts p ON p.account_num = c.account_num
    UNION ALL
    SELECT 'account_client', c.client
    FROM bank_accounts c ANTI JOIN bank_clients p ON p.client_id = c.client
    UNION ALL
    SELECT 'blacklist_client', c.passport_num
    FROM passport_blacklist c ANTI JOIN bank_clients p ON p.passport_num = c.passport_num
)
SELECT relationship, missing_value, count(*) AS row_count FROM unmatched WHERE missing_value IS NOT NULL GROUP BY ALL
