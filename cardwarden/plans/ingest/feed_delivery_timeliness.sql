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
SELECT
    batch_dt,
    feed,
    count(*) AS file_count,
    count(*) FILTER (WHERE arrived_at >= batch_dt + INTERVAL 2 DAYS) AS late_files,
    CAST(CAST(max(arrived_at) AS DATE) - batch_dt AS INTEGER) AS max_delay_days,
    max(arrived_at) AS completed_at
FROM routed
WHERE batch_dt IS NOT NULL
GROUP BY batch_dt, feed
