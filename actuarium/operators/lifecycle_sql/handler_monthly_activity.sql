WITH tx AS (SELECT DISTINCT * FROM raw_transactions)
SELECT handler_id, CAST(date_trunc('month', event_timestamp) AS DATE) AS event_month, COUNT(*) AS n_events, COUNT(DISTINCT claim_id) AS n_claims, AVG(CASE WHEN lower(regexp_replace(auto_or_manual, '^\s+|\s+$', '', 'g')) = 'auto rule' THEN 1.0 ELSE 0.0 END) AS auto_share FROM tx GROUP BY 1, 2
