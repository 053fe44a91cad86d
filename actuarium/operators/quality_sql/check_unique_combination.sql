SELECT claim_id, CAST(date_trunc('month', valuation_date) AS DATE) AS valuation_month, COUNT(*) AS n_rows FROM raw_reserve_snapshot GROUP BY 1, 2 HAVING COUNT(*) > 1
