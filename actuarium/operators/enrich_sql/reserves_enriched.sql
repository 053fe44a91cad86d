WITH claims AS (SELECT DISTINCT * FROM raw_claims),
reserves AS (SELECT DISTINCT * FROM raw_reserve_snapshot)
SELECT r.claim_id, CAST(year(c.accident_date) AS INTEGER) AS accident_year, CAST(date_trunc('month', c.accident_date) AS DATE) AS accident_month, r.valuation_date, CAST(date_trunc('month', r.valuation_date) AS DATE) AS valuation_month, r.case_reserve_amount, r.expense_reserve_amount FROM reserves r LEFT JOIN claims c ON c.claim_id = r.claim_id
