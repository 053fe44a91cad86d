WITH snapshots AS (SELECT DISTINCT claim_id, valuation_date, case_reserve_amount::DECIMAL(18, 2) AS amount
                   FROM raw_reserve_snapshot WHERE valuation_date <= DATE '2025-12-31'),
payments AS (SELECT DISTINCT payment_id, claim_id, payment_date, payment_amount::DECIMAL(18, 2) AS amount
             FROM raw_payments WHERE payment_date <= DATE '2025-12-31'),
held AS (SELECT y.valuation_year, c.claim_id, year(c.accident_date) AS accident_year,
                (SELECT arg_max(amount, valuation_date) FROM snapshots s
                 WHERE s.claim_id = c.claim_id AND s.valuation_date <= make_date(y.valuation_year, 12, 31)) AS held,
                (SELECT arg_max(amount, valuation_date) FROM snapshots s WHERE s.claim_id = c.claim_id) AS remaining,
                (SELECT coalesce(sum(amount), 0) FROM payments p
                 WHERE p.claim_id = c.claim_id AND p.payment_date > make_date(y.valuation_year, 12, 31)) AS paid
         FROM (SELECT DISTINCT claim_id, accident_date FROM raw_claims) c
         CROSS JOIN (SELECT unnest(range(2010, 2025))::INT AS valuation_year) y)
SELECT valuation_year, accident_year::INT AS accident_year, sum(held)::DOUBLE AS reserve_held, sum(paid)::DOUBLE AS paid_since,
       sum(remaining)::DOUBLE AS reserve_left, (sum(paid) + sum(remaining) - sum(held))::DOUBLE AS shortfall
FROM held WHERE held IS NOT NULL GROUP BY ALL
