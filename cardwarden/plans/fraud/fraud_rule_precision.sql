WITH linked AS (
    SELECT
        t.*, CAST(trans_date AS DATE) AS trans_day, valid_to, client_id, passport_num AS passport, passport_valid_to,
        phone, last_name || ' ' || first_name || ' ' || patronymic AS fio
    FROM card_transactions t
    JOIN bank_cards USING (card_num)
    JOIN bank_accounts USING (account_num)
    JOIN bank_clients ON client_id = client
), tested AS (
    SELECT
        trans_id,
        is_fraud,
        unnest(['account', 'passport', 'account', 'passport']) AS event_type,
        unnest(['as_of', 'as_of', 'event_time', 'event_time']) AS timing,
        unnest([
            valid_to < DATE '2024-02-26',
            passport_valid_to < DATE '2024-02-26' OR passport_valid_to IS NOT NULL AND passport_num IS NOT NULL,
            trans_day <= DATE '2024-02-26' AND trans_day > valid_to,
            trans_day <= DATE '2024-02-26' AND (trans_day > passport_valid_to OR trans_day >= entry_dt::DATE)
        ]) AS is_hit
    FROM linked
    JOIN fraud_labels USING (trans_id)
    LEFT JOIN passport_blacklist ON passport_num = passport
)
SELECT
    event_type,
    timing,
    count(DISTINCT trans_id) AS judged_count,
    count(DISTINCT trans_id) FILTER (WHERE is_fraud = 1) AS fraud_count,
    fraud_count / judged_count AS fraud_share
FROM tested
WHERE is_hit
GROUP BY event_type, timing
