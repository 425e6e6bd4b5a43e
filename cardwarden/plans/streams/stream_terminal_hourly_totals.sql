SELECT
    terminal,
    date_trunc('hour', trans_date) AS hour_start,
    count(*) AS row_count,
    count(*) FILTER (WHERE oper_result = 'REJECT') AS reject_count,
    CAST(coalesce(sum(amt) FILTER (WHERE oper_result = 'SUCCESS'), 0) AS DECIMAL(20, 2)) AS success_amt
FROM card_transactions
WHERE terminal IS NOT NULL AND trans_date IS NOT NULL
GROUP BY terminal, hour_start
