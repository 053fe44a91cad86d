WITH ev AS (SELECT claim_id, transaction_id, lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS t, event_timestamp FROM (SELECT DISTINCT * FROM raw_transactions) WHERE claim_id IS NOT NULL AND lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) IN ('received', 'opened', 'investigation', 'approved', 'closed', 'reopened'))
SELECT claim_id, arg_max(t, (event_timestamp, transaction_id)) AS status, MAX(event_timestamp) AS status_time, COUNT(*) AS n_events FROM ev GROUP BY claim_id
