SELECT DISTINCT * FROM raw_transactions
