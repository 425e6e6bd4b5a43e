SELECT
    client_id, b.passport_num AS listed_as, c.passport_num, count(*) AS listing_count, min(entry_dt) AS first_entry_dt
FROM bank_clients c
JOIN passport_blacklist b
    ON regexp_replace(b.passport_num, '[^0-9]', '', 'g') = regexp_replace(c.passport_num, '[^0-9]', '', 'g')
WHERE regexp_matches(c.passport_num, '[0-9]')
    AND NOT EXISTS (SELECT 1 FROM passport_blacklist WHERE passport_num = c.passport_num)
GROUP BY client_id, b.passport_num, c.passport_num
