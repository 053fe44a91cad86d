SELECT 'raw_policy' AS table_name, COUNT(*) AS row_count FROM raw_policy UNION ALL SELECT 'raw_exposure' AS table_name, COUNT(*) AS row_count FROM raw_exposure UNION ALL SELECT 'raw_claims' AS table_name, COUNT(*) AS row_count FROM raw_claims UNION ALL SELECT 'raw_payments' AS table_name, COUNT(*) AS row_count FROM raw_payments UNION ALL SELECT 'raw_reserve_snapshot' AS table_name, COUNT(*) AS row_count FROM raw_reserve_snapshot UNION ALL SELECT 'raw_transactions' AS table_name, COUNT(*) AS row_count FROM raw_transactions UNION ALL SELECT 'raw_calendar' AS table_name, COUNT(*) AS row_count FROM raw_calendar
