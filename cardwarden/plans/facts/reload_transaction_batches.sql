SELECT
    batch_dt, count(*) AS row_count, count(DISTINCT trans_id) AS id_count, CAST(sum(amt) AS DECIMAL(20, 2)) AS amt_total
FROM card_transactions
GROUP BY batch_dt
