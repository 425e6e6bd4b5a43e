WITH flagged AS (
    SELECT
        client_id, passport_num, last_name || ' ' || first_name || ' ' || patronymic AS fio, phone, passport_valid_to,
        (passport_valid_to < DATE '2024-02-26') IS TRUE AS is_expired,
        EXISTS (SELECT 1 FROM passport_blacklist b WHERE b.passport_num = c.passport_num) AS is_listed,
        passport_valid_to IS NULL AS is_exempt
    FROM bank_clients c
)
SELECT * FROM flagged WHERE is_expired OR is_listed
