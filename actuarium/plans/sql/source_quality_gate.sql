WITH c AS (SELECT 'raw_policy' AS table_name, 'policy_number' AS column_name, 'not_null' AS check_type, COUNT(*) FILTER (WHERE policy_number IS NULL) AS failures FROM raw_policy UNION ALL SELECT 'raw_exposure' AS table_name, 'policy_number' AS column_name, 'not_null' AS check_type, COUNT(*) FILTER (WHERE policy_number IS NULL) AS failures FROM raw_exposure UNION ALL SELECT 'raw_exposure' AS table_name, 'date_month' AS column_name, 'not_null' AS check_type, COUNT(*) FILTER (WHERE date_month IS NULL) AS failures FROM raw_exposure UNION ALL SELECT 'raw_claims' AS table_name, 'claim_id' AS column_name, 'not_null' AS check_type, COUNT(*) FILTER (WHERE claim_id IS NULL) AS failures FROM raw_claims UNION ALL SELECT 'raw_claims' AS table_name, 'policy_number' AS column_name, 'not_null' AS check_type, COUNT(*) FILTER (WHERE policy_number IS NULL) AS failures FROM raw_claims UNION ALL SELECT 'raw_payments' AS table_name, 'payment_id' AS column_name, 'not_null' AS check_type, COUNT(*) FILTER (WHERE payment_id IS NULL) AS failures FROM raw_payments UNION ALL SELECT 'raw_payments' AS table_name, 'claim_id' AS column_name, 'not_null' AS check_type, COUNT(*) FILTER (WHERE claim_id IS NULL) AS failures FROM raw_payments UNION ALL SELECT 'raw_reserve_snapshot' AS table_name, 'claim_id' AS column_name, 'not_null' AS check_type, COUNT(*) FILTER (WHERE claim_id IS NULL) AS failures FROM raw_reserve_snapshot UNION ALL SELECT 'raw_reserve_snapshot' AS table_name, 'valuation_date' AS column_name, 'not_null' AS check_type, COUNT(*) FILTER (WHERE valuation_date IS NULL) AS failures FROM raw_reserve_snapshot UNION ALL SELECT 'raw_calendar' AS table_name, 'date_month' AS column_name, 'not_null' AS check_type, COUNT(*) FILTER (WHERE date_month IS NULL) AS failures FROM raw_calendar UNION ALL SELECT 'raw_transactions' AS table_name, 'transaction_id' AS column_name, 'not_null' AS check_type, COUNT(*) FILTER (WHERE transaction_id IS NULL) AS failures FROM raw_transactions UNION ALL SELECT 'raw_transactions' AS table_name, 'claim_id' AS column_name, 'not_null' AS check_type, COUNT(*) FILTER (WHERE claim_id IS NULL) AS failures FROM raw_transactions UNION ALL SELECT 'raw_policy', 'policy_number', 'unique', (SELECT COUNT(*) FROM (SELECT policy_number FROM raw_policy WHERE policy_number IS NOT NULL GROUP BY policy_number HAVING COUNT(*) > 1)) UNION ALL SELECT 'raw_claims', 'claim_id', 'unique', (SELECT COUNT(*) FROM (SELECT claim_id FROM raw_claims WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING COUNT(*) > 1)) UNION ALL SELECT 'raw_payments', 'payment_id', 'unique', (SELECT COUNT(*) FROM (SELECT payment_id FROM raw_payments WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING COUNT(*) > 1)) UNION ALL SELECT 'raw_calendar', 'date_month', 'unique', (SELECT COUNT(*) FROM (SELECT date_month FROM raw_calendar WHERE date_month IS NOT NULL GROUP BY date_month HAVING COUNT(*) > 1)) UNION ALL SELECT 'raw_transactions', 'transaction_id', 'unique', (SELECT COUNT(*) FROM (SELECT transaction_id FROM raw_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING COUNT(*) > 1)) UNION ALL SELECT 'raw_claims', 'policy_number', 'relationship', (SELECT COUNT(*) FROM raw_claims x WHERE x.policy_number IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_policy y WHERE y.policy_number = x.policy_number)) UNION ALL SELECT 'raw_payments', 'claim_id', 'relationship', (SELECT COUNT(*) FROM raw_payments x WHERE x.claim_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_claims y WHERE y.claim_id = x.claim_id)))
SELECT table_name, column_name, check_type, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'error' END AS status FROM c
