SELECT *
FROM card_transactions t
WHERE trans_date = (SELECT min(trans_date) FROM card_transactions WHERE card_num = t.card_num)
