SELECT passport_num, entry_dt, batch_dt FROM passport_blacklist
