WITH claims AS (SELECT DISTINCT * FROM raw_claims),
est AS (SELECT claim_id, arg_max(expected_loss, estimate_date) AS e FROM (SELECT DISTINCT * FROM claim_estimate) WHERE expected_loss IS NOT NULL GROUP BY claim_id),
sched AS (SELECT c.claim_id, sp.month_offset, CAST(c.accident_date + to_months(sp.month_offset) AS DATE) AS payment_date, CAST(ROUND(CAST(est.e * COALESCE((SELECT PRODUCT(lp.factor) FROM loading_periods lp WHERE lp.loading_kind = 'weather_severity' AND CAST(date_trunc('month', c.accident_date) AS DATE) BETWEEN CAST(date_trunc('month', lp.first_month) AS DATE) AND CAST(date_trunc('month', lp.last_month) AS DATE)), 1.0) * sp.share * COALESCE((SELECT PRODUCT(lp.factor) FROM loading_periods lp WHERE lp.loading_kind = 'weather_severity' AND CAST(date_trunc('month', CAST(c.accident_date + to_months(sp.month_offset) AS DATE)) AS DATE) BETWEEN CAST(date_trunc('month', lp.first_month) AS DATE) AND CAST(date_trunc('month', lp.last_month) AS DATE)), 1.0) AS DECIMAL(38,10)), 2) AS DOUBLE) AS amount FROM claims c JOIN est ON est.claim_id = c.claim_id JOIN settlement_pattern sp ON sp.loss_type = c.loss_type WHERE CAST(c.accident_date + to_months(sp.month_offset) AS DATE) <= DATE '2025-12-31')
SELECT * FROM sched
