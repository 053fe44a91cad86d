WITH ev AS (SELECT claim_id, lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS t, event_timestamp FROM (SELECT DISTINCT * FROM raw_transactions) WHERE claim_id IS NOT NULL AND lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) IN ('received', 'opened', 'investigation', 'approved', 'closed', 'reopened')),
ms AS (SELECT claim_id, MIN(event_timestamp) FILTER (WHERE t = 'received') AS received_at, MIN(event_timestamp) FILTER (WHERE t = 'opened') AS opened_at, MIN(event_timestamp) FILTER (WHERE t = 'investigation') AS investigation_at, MIN(event_timestamp) FILTER (WHERE t = 'approved') AS approved_at, MAX(event_timestamp) FILTER (WHERE t = 'closed') AS closed_at, MIN(event_timestamp) FILTER (WHERE t = 'reopened') AS reopened_at, COUNT(*) AS n_events FROM ev GROUP BY claim_id)
SELECT md5(claim_id || '-' || 'received') AS transaction_id, claim_id, 'received' AS event_type, received_at AS event_timestamp FROM ms WHERE received_at IS NOT NULL UNION ALL SELECT md5(claim_id || '-' || 'opened') AS transaction_id, claim_id, 'opened' AS event_type, opened_at AS event_timestamp FROM ms WHERE opened_at IS NOT NULL UNION ALL SELECT md5(claim_id || '-' || 'investigation') AS transaction_id, claim_id, 'investigation' AS event_type, investigation_at AS event_timestamp FROM ms WHERE investigation_at IS NOT NULL UNION ALL SELECT md5(claim_id || '-' || 'approved') AS transaction_id, claim_id, 'approved' AS event_type, approved_at AS event_timestamp FROM ms WHERE approved_at IS NOT NULL UNION ALL SELECT md5(claim_id || '-' || 'closed') AS transaction_id, claim_id, 'closed' AS event_type, closed_at AS event_timestamp FROM ms WHERE closed_at IS NOT NULL UNION ALL SELECT md5(claim_id || '-' || 'reopened') AS transaction_id, claim_id, 'reopened' AS event_type, reopened_at AS event_timestamp FROM ms WHERE reopened_at IS NOT NULL
