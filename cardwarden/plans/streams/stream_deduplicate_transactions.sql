SELECT DISTINCT trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal FROM card_transactions
