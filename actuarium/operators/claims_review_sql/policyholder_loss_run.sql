WITH holders AS (SELECT DISTINCT policy_number, policy_holder_id FROM raw_policy),
premiums AS (SELECT h.policy_holder_id, year(e.date_month) AS accident_year, e.earned_premium
             FROM (SELECT DISTINCT * FROM raw_exposure) e JOIN holders h USING (policy_number)),
costs AS (SELECT h.policy_holder_id, year(c.accident_date) AS accident_year, c.claim_id,
                 (SELECT sum(payment_amount::DECIMAL(18, 2)) FROM (SELECT DISTINCT * FROM raw_payments) p WHERE p.claim_id = c.claim_id) AS paid,
                 (SELECT arg_max(coalesce(case_reserve_amount::DECIMAL(18, 2) + expense_reserve_amount::DECIMAL(18, 2), 0), valuation_date)
                  FROM raw_reserve_snapshot r WHERE r.claim_id = c.claim_id) AS reserve
          FROM (SELECT DISTINCT * FROM raw_claims) c JOIN holders h USING (policy_number)),
years AS (SELECT policy_holder_id, accident_year FROM premiums UNION SELECT policy_holder_id, accident_year FROM costs),
earned AS (SELECT policy_holder_id, accident_year, sum(earned_premium::DECIMAL(38, 12))::DOUBLE AS premium FROM premiums GROUP BY ALL),
lost AS (SELECT policy_holder_id, accident_year, count(*) AS n, coalesce(sum(paid), 0) AS paid, coalesce(sum(reserve), 0) AS reserve
         FROM costs GROUP BY ALL)
SELECT policy_holder_id, accident_year::INT AS accident_year, coalesce(premium, 0) AS earned_premium, coalesce(n, 0) AS n_claims,
       coalesce(paid, 0)::DOUBLE AS paid_amount, coalesce(reserve, 0)::DOUBLE AS reserve_amount,
       (coalesce(paid, 0) + coalesce(reserve, 0))::DOUBLE AS incurred_amount,
       (coalesce(paid, 0) + coalesce(reserve, 0))::DOUBLE / nullif(coalesce(premium, 0), 0) AS loss_ratio
FROM years LEFT JOIN earned USING (policy_holder_id, accident_year) LEFT JOIN lost USING (policy_holder_id, accident_year)
