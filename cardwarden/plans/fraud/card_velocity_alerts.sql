WITH operations AS (
    SELECT card_num, trans_date, coalesce(max(amt), 0) AS amt
    FROM card_transactions
    WHERE card_num IS NOT NULL AND trans_date IS NOT NULL AND trans_id IS NOT NULL
    GROUP BY card_num, trans_date, trans_id
)
SELECT DISTINCT
    card_num,
    trans_date AS event_dt,
    count(*) OVER recent AS operation_count,
    CAST(sum(amt) OVER recent AS DECIMAL(20, 2)) AS amt_total
FROM operations
WINDOW recent AS (PARTITION BY card_num ORDER BY trans_date RANGE INTERVAL 600 SECONDS PRECEDING)
QUALIFY operation_count >= 5
