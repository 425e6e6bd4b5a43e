WITH once_each AS (
    SELECT DISTINCT * EXCLUDE (batch_dt) FROM card_transactions WHERE trans_date < TIMESTAMP '2024-02-27 00:00:00'
), linked AS (
    SELECT
        t.*, CAST(trans_date AS DATE) AS trans_day, valid_to, client_id, passport_num AS passport, passport_valid_to,
        phone, last_name || ' ' || first_name || ' ' || patronymic AS fio
    FROM once_each t
    JOIN bank_cards USING (card_num)
    JOIN bank_accounts USING (account_num)
    JOIN bank_clients ON client_id = client
), hits AS (
    SELECT *, 'account' AS event_type FROM linked WHERE trans_day > valid_to
    UNION ALL
    SELECT *, 'passport'
    FROM linked
    WHERE trans_day > passport_valid_to
        OR EXISTS (SELECT 1 FROM passport_blacklist WHERE passport_num = passport AND entry_dt::DATE <= trans_day)
)
SELECT
    client_id,
    event_type,
    count(*) AS hit_count,
    count(DISTINCT card_num) AS card_count,
    CAST(coalesce(sum(amt) FILTER (WHERE oper_result = 'SUCCESS'), 0) AS DECIMAL(20, 2)) AS success_amt,
    min(trans_date) AS first_dt,
    max(trans_date) AS last_dt
FROM hits
GROUP BY client_id, event_type
