WITH linked AS (
    SELECT
        t.*, CAST(trans_date AS DATE) AS trans_day, valid_to, client_id, passport_num AS passport, passport_valid_to,
        phone, last_name || ' ' || first_name || ' ' || patronymic AS fio
    FROM card_transactions t
    JOIN bank_cards USING (card_num)
    JOIN bank_accounts USING (account_num)
    JOIN bank_clients ON client_id = client
), newly_listed AS (
    SELECT passport_num AS passport, min(entry_dt) AS entry_dt
    FROM passport_blacklist
    GROUP BY passport_num
    HAVING min(batch_dt) = (SELECT max(batch_dt) FROM passport_blacklist)
)
SELECT passport, client_id, entry_dt, trans_id, trans_date, amt, card_num, trans_day >= entry_dt::DATE AS after_entry
FROM linked
JOIN newly_listed USING (passport)
