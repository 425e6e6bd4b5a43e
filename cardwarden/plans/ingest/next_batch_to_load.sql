WITH named AS (
    SELECT *, string_split(path, '/')[-1] AS file_name FROM landing_files
), routed AS (
    SELECT
        *,
        CASE
            WHEN ends_with(file_name, '.txt') THEN 'transactions'
            WHEN starts_with(file_name, 'terminals_') THEN 'terminals'
            WHEN starts_with(file_name, 'passport_blacklist_') THEN 'blacklist'
        END AS feed,
        CASE WHEN feed IS NOT NULL
            THEN CAST(try_strptime(regexp_extract(file_name, '_([0-9]{8})\.[^_]*$', 1), '%d%m%Y') AS DATE)
        END AS batch_dt
    FROM named
)
SELECT batch_dt, count(*) AS file_count
FROM routed
WHERE feed = 'transactions' AND batch_dt IS NOT NULL AND batch_dt NOT IN (SELECT batch_dt FROM card_transactions)
GROUP BY batch_dt
ORDER BY batch_dt
LIMIT 1
