SELECT trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal, batch_dt FROM card_transactions
