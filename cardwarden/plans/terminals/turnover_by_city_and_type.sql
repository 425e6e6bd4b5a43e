WITH placed AS (
    SELECT t.*, h.id AS version_id, terminal_type, terminal_city, terminal_address
    FROM (SELECT *, row_number() OVER () AS row_no FROM card_transactions) t
    LEFT JOIN terminal_history h
        ON terminal_id = terminal AND effective_from <= trans_date AND trans_date < effective_to + INTERVAL 1 SECOND
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY h.id DESC) = 1
)
SELECT
    CAST(3 - grouping(business_dt) - grouping(terminal_city) - grouping(terminal_type) AS INTEGER) AS detail_level,
    business_dt,
    terminal_city,
    terminal_type,
    count(*) AS row_count,
    count(*) FILTER (WHERE oper_result = 'REJECT') AS reject_count,
    CAST(coalesce(sum(amt) FILTER (WHERE oper_result = 'SUCCESS'), 0) AS DECIMAL(20, 2)) AS success_amt
FROM (SELECT *, CAST(trans_date AS DATE) AS business_dt FROM placed WHERE trans_date IS NOT NULL)
GROUP BY ROLLUP (business_dt, terminal_city, terminal_type)
HAVING count(*) > 0
