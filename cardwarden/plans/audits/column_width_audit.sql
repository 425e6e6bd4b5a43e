WITH cells (source_table, column_name, raw_value) AS (
    SELECT 'bank_cards', name, text FROM bank_cards
    UNPIVOT (text FOR name IN (card_num, account_num))
    UNION ALL
    SELECT 'bank_accounts', name, text FROM bank_accounts
    UNPIVOT (text FOR name IN (account_num, client))
    UNION ALL
    SELECT 'bank_clients', name, text FROM bank_clients
    UNPIVOT (text FOR name IN (client_id, last_name, first_name, patronymic, passport_num, phone))
    UNION ALL
    SELECT 'card_transactions', name, text FROM card_transactions
    UNPIVOT (text FOR name IN (trans_id, card_num, oper_type, oper_result, terminal))
    UNION ALL
    SELECT 'passport_blacklist', name, text FROM passport_blacklist
    UNPIVOT (text FOR name IN (passport_num))
    UNION ALL
    SELECT 'terminal_snapshots', name, text FROM terminal_snapshots
    UNPIVOT (text FOR name IN (terminal_id, terminal_type, terminal_city, terminal_address))
    UNION ALL
    SELECT 'terminal_history', name, text FROM terminal_history
    UNPIVOT (text FOR name IN (terminal_id, terminal_type, terminal_city, terminal_address))
)
SELECT
    source_table,
    column_name,
    raw_value,
    CAST(length(raw_value) AS INTEGER) AS value_length,
    if(source_table = 'terminal_snapshots' AND column_name = 'terminal_address', 500, 128) AS declared_width,
    count(*) AS row_count
FROM cells
WHERE value_length > declared_width
GROUP BY source_table, column_name, raw_value
