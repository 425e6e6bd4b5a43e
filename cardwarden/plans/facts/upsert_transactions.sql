SELECT *, min(batch_dt) OVER (PARTITION BY trans_id) AS first_batch_dt
FROM card_transactions
WHERE trans_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trans_id
    ORDER BY
        batch_dt DESC, trans_date DESC NULLS LAST, amt DESC NULLS LAST, card_num DESC NULLS LAST,
        oper_type DESC NULLS LAST, oper_result DESC NULLS LAST, terminal DESC NULLS LAST
) = 1
