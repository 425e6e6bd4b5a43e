SELECT CAST(day_end AS DATE) AS business_dt, terminal_city, terminal_type, count(DISTINCT terminal_id) AS terminal_count
FROM generate_series(TIMESTAMP '2023-10-01 23:59:59', TIMESTAMP '2024-02-16 23:59:59', INTERVAL 1 DAY) AS days(day_end)
JOIN terminal_history ON day_end BETWEEN effective_from AND effective_to
WHERE terminal_id IS NOT NULL
GROUP BY ALL
