WITH m AS (SELECT MAX(payment_date) AS m FROM raw_payments),
taken AS (SELECT DISTINCT i.* FROM raw_payments_incoming i, m WHERE i.payment_date > COALESCE(m.m, DATE '0001-01-01')),
merged AS (SELECT p.* FROM raw_payments p WHERE p.payment_id NOT IN (SELECT payment_id FROM taken) UNION ALL SELECT * FROM taken)
SELECT payment_id, claim_id, payment_date, payment_amount FROM merged
