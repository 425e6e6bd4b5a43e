WITH checked AS (
    SELECT
        *,
        batch_dt - CAST(trans_date AS DATE) AS delay,
        EXISTS (SELECT 1 FROM card_transactions WHERE trans_id = t.trans_id AND batch_dt < t.batch_dt) AS is_resent,
        trans_id || trans_date || amt || card_num || oper_type || oper_result || terminal IS NULL AS is_incomplete
    FROM card_transactions t
)
SELECT
    batch_dt,
    count(*) AS row_count,
    CAST(sum(amt) AS DECIMAL(20, 2)) AS amt_total,
    count(*) FILTER (WHERE delay > 0) AS late_rows,
    count(*) FILTER (WHERE delay < 0) AS early_rows,
    CAST(max(delay) AS INTEGER) AS max_delay_days,
    count(*) FILTER (WHERE is_resent) AS resent_rows,
    count(*) FILTER (WHERE is_incomplete) AS incomplete_rows
FROM checked
GROUP BY batch_dt
