SELECT claim_id, CAST(ROUND(COALESCE(SUM(CAST(payment_amount AS DECIMAL(18,2))), 0), 2) AS DOUBLE) AS paid_to_date, COUNT(*) AS n_payments, MAX(payment_date) AS last_payment_date FROM (SELECT DISTINCT * FROM raw_payments) WHERE claim_id IS NOT NULL GROUP BY claim_id
