WITH claims AS (SELECT DISTINCT * FROM raw_claims),
payments AS (SELECT DISTINCT * FROM raw_payments),
pao AS (SELECT c.claim_id, CAST(k.m AS INTEGER) AS month_index, CAST(c.accident_date + to_months(CAST(k.m AS INTEGER)) AS DATE) AS valuation_date, CAST(COALESCE((SELECT SUM(CAST(p.payment_amount AS DECIMAL(18,2))) FROM payments p WHERE p.claim_id = c.claim_id AND p.payment_date <= CAST(c.accident_date + to_months(CAST(k.m AS INTEGER)) AS DATE)), 0) AS DOUBLE) AS paid_to_date FROM claims c, range(0, 120) k(m) WHERE c.accident_date IS NOT NULL AND CAST(c.accident_date + to_months(CAST(k.m AS INTEGER)) AS DATE) <= DATE '2025-12-31'),
est AS (SELECT claim_id, arg_max(expected_loss, estimate_date) AS e FROM (SELECT DISTINCT * FROM claim_estimate) WHERE expected_loss IS NOT NULL GROUP BY claim_id)
SELECT pao.claim_id, pao.month_index, pao.valuation_date, CAST(ROUND(CAST(GREATEST(0.0, est.e * (0.6 + 0.4 * (1 - exp(-pao.month_index / 18.0))) - pao.paid_to_date) AS DECIMAL(38,10)), 2) AS DOUBLE) AS case_reserve_amount, CAST(ROUND(CAST(0.10 * GREATEST(0.0, est.e * (0.6 + 0.4 * (1 - exp(-pao.month_index / 18.0))) - pao.paid_to_date) AS DECIMAL(38,10)), 2) AS DOUBLE) AS expense_reserve_amount FROM pao JOIN est ON est.claim_id = pao.claim_id
