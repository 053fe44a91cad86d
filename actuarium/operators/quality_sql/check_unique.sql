SELECT CAST(payment_id AS VARCHAR) AS value, COUNT(*) AS n_rows FROM raw_payments WHERE payment_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1
