WITH attempts AS (
    SELECT *
    FROM (SELECT DISTINCT card_num, trans_date, trans_id, amt, oper_result FROM card_transactions)
    WHERE COLUMNS(*) IS NOT NULL
), last_four AS (
    SELECT
        *,
        list(oper_result) OVER four AS results,
        list(amt) OVER four AS amounts,
        min(trans_date) OVER four AS first_dt
    FROM attempts
    WINDOW four AS (PARTITION BY card_num ORDER BY trans_date, trans_id, amt, oper_result ROWS 3 PRECEDING)
)
SELECT card_num, trans_date AS event_dt, trans_id, amt, first_dt, amounts[1] AS first_amt
FROM last_four
WHERE results = ['REJECT', 'REJECT', 'REJECT', 'SUCCESS']
    AND amounts[1] > amounts[2] AND amounts[2] > amounts[3] AND amounts[3] > amounts[4]
    AND trans_date <= first_dt + INTERVAL 1200 SECONDS
