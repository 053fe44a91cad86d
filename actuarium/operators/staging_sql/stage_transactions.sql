SELECT transaction_id, claim_id, event_type, event_timestamp, handler_id, auto_or_manual, comment FROM raw_transactions
