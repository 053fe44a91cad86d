SELECT payment_id, claim_id, payment_date, payment_amount FROM raw_payments
