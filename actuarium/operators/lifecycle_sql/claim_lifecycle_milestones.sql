WITH ev AS (SELECT claim_id, lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS t, event_timestamp FROM (SELECT DISTINCT * FROM raw_transactions) WHERE claim_id IS NOT NULL AND lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) IN ('received', 'opened', 'investigation', 'approved', 'closed', 'reopened')),
ms AS (SELECT claim_id, MIN(event_timestamp) FILTER (WHERE t = 'received') AS received_at, MIN(event_timestamp) FILTER (WHERE t = 'opened') AS opened_at, MIN(event_timestamp) FILTER (WHERE t = 'investigation') AS investigation_at, MIN(event_timestamp) FILTER (WHERE t = 'approved') AS approved_at, MAX(event_timestamp) FILTER (WHERE t = 'closed') AS closed_at, MIN(event_timestamp) FILTER (WHERE t = 'reopened') AS reopened_at, COUNT(*) AS n_events FROM ev GROUP BY claim_id)
SELECT * FROM ms
