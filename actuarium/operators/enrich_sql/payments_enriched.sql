WITH claims AS (SELECT DISTINCT * FROM raw_claims),
payments AS (SELECT DISTINCT * FROM raw_payments)
SELECT p.payment_id, p.claim_id, p.payment_date, CAST(date_trunc('month', p.payment_date) AS DATE) AS payment_month, CAST(year(p.payment_date) AS INTEGER) AS payment_year, p.payment_amount, cal.inflation_factor, CAST(ROUND(CAST(p.payment_amount AS DECIMAL(18,2)) * CAST(cal.inflation_factor AS DECIMAL(18,6)), 2) AS DOUBLE) AS payment_amount_inflated, CAST(year(c.accident_date) AS INTEGER) AS accident_year FROM payments p LEFT JOIN raw_calendar cal ON cal.date_month = CAST(date_trunc('month', p.payment_date) AS DATE) LEFT JOIN claims c ON c.claim_id = p.claim_id
