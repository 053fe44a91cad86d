WITH exposure AS (SELECT DISTINCT * FROM raw_exposure),
ex AS (SELECT date_month, COUNT(*) AS policy_months, SUM(0.05 * COALESCE((SELECT PRODUCT(lp.factor) FROM loading_periods lp WHERE lp.loading_kind = 'pandemic_frequency' AND e.date_month BETWEEN CAST(date_trunc('month', lp.first_month) AS DATE) AND CAST(date_trunc('month', lp.last_month) AS DATE)), 1.0) * COALESCE((SELECT PRODUCT(lp.factor) FROM loading_periods lp WHERE lp.loading_kind = 'travel_frequency' AND e.date_month BETWEEN CAST(date_trunc('month', lp.first_month) AS DATE) AND CAST(date_trunc('month', lp.last_month) AS DATE)), 1.0)) AS expected_claims FROM exposure e GROUP BY date_month)
SELECT * FROM ex
