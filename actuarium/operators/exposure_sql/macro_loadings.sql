WITH claims AS (SELECT DISTINCT * FROM raw_claims)
SELECT claim_id, CAST(date_trunc('month', accident_date) AS DATE) AS accident_month, COALESCE((SELECT PRODUCT(lp.factor) FROM loading_periods lp WHERE lp.loading_kind = 'pandemic_frequency' AND CAST(date_trunc('month', accident_date) AS DATE) BETWEEN CAST(date_trunc('month', lp.first_month) AS DATE) AND CAST(date_trunc('month', lp.last_month) AS DATE)), 1.0) AS pandemic_frequency, COALESCE((SELECT PRODUCT(lp.factor) FROM loading_periods lp WHERE lp.loading_kind = 'weather_severity' AND CAST(date_trunc('month', accident_date) AS DATE) BETWEEN CAST(date_trunc('month', lp.first_month) AS DATE) AND CAST(date_trunc('month', lp.last_month) AS DATE)), 1.0) AS weather_severity, COALESCE((SELECT PRODUCT(lp.factor) FROM loading_periods lp WHERE lp.loading_kind = 'travel_frequency' AND CAST(date_trunc('month', accident_date) AS DATE) BETWEEN CAST(date_trunc('month', lp.first_month) AS DATE) AND CAST(date_trunc('month', lp.last_month) AS DATE)), 1.0) AS travel_frequency FROM claims
