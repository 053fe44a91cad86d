WITH exposure AS (SELECT DISTINCT * FROM raw_exposure),
claims AS (SELECT DISTINCT * FROM raw_claims),
ex AS (SELECT date_month, COUNT(*) AS policy_months, SUM(0.05 * COALESCE((SELECT PRODUCT(lp.factor) FROM loading_periods lp WHERE lp.loading_kind = 'pandemic_frequency' AND e.date_month BETWEEN CAST(date_trunc('month', lp.first_month) AS DATE) AND CAST(date_trunc('month', lp.last_month) AS DATE)), 1.0) * COALESCE((SELECT PRODUCT(lp.factor) FROM loading_periods lp WHERE lp.loading_kind = 'travel_frequency' AND e.date_month BETWEEN CAST(date_trunc('month', lp.first_month) AS DATE) AND CAST(date_trunc('month', lp.last_month) AS DATE)), 1.0)) AS expected_claims FROM exposure e GROUP BY date_month),
act AS (SELECT CAST(date_trunc('month', accident_date) AS DATE) AS date_month, COUNT(DISTINCT claim_id) AS n FROM claims GROUP BY 1)
SELECT ex.date_month, ex.expected_claims, COALESCE(act.n, 0) AS actual_claims, COALESCE(act.n, 0) / NULLIF(ex.expected_claims, 0) AS ratio FROM ex LEFT JOIN act ON act.date_month = ex.date_month
