WITH rejects AS (
    SELECT
        *,
        trans_date > lag(trans_date) OVER (PARTITION BY card_num ORDER BY trans_date) + INTERVAL 600 SECONDS AS is_start
    FROM card_transactions
    WHERE oper_result = 'REJECT' AND card_num IS NOT NULL AND trans_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (WHERE is_start) OVER (PARTITION BY card_num ORDER BY trans_date) AS burst FROM rejects
)
SELECT card_num, min(trans_date) AS first_dt, max(trans_date) AS last_dt, count(*) AS row_count, max(amt) AS max_amt
FROM numbered
GROUP BY card_num, burst
HAVING count(DISTINCT trans_date) >= 3
