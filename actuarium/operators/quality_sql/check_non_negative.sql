SELECT * FROM raw_reserve_snapshot WHERE case_reserve_amount < 0
