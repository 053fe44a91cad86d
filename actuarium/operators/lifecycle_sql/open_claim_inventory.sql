WITH events AS (SELECT DISTINCT transaction_id, claim_id, event_timestamp,
                       lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) IN ('received', 'opened', 'reopened') AS opens
                FROM raw_transactions
                WHERE lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) IN ('received', 'opened', 'reopened', 'closed')),
changes AS (SELECT claim_id, event_timestamp, opens,
                   coalesce(lag(opens) OVER (PARTITION BY claim_id ORDER BY event_timestamp, transaction_id), false) AS was_open FROM events),
moves AS (SELECT lower(regexp_replace(c.loss_type, '^\s+|\s+$', '', 'g')) AS loss_type, m.event_timestamp::DATE AS day,
                 CASE WHEN opens THEN 1 ELSE -1 END AS step
          FROM changes m LEFT JOIN (SELECT DISTINCT claim_id, loss_type FROM raw_claims) c USING (claim_id) WHERE opens <> was_open)
SELECT t.loss_type, k.date_month AS "month", coalesce(sum(step) FILTER (day < k.date_month), 0)::BIGINT AS open_at_start,
       count(*) FILTER (step = 1 AND date_trunc('month', day) = k.date_month) AS n_opened,
       count(*) FILTER (step = -1 AND date_trunc('month', day) = k.date_month) AS n_closed,
       coalesce(sum(step) FILTER (day < k.date_month + INTERVAL 1 MONTH), 0)::BIGINT AS open_at_end
FROM raw_calendar k CROSS JOIN (SELECT DISTINCT loss_type FROM moves) t JOIN moves m ON m.loss_type IS NOT DISTINCT FROM t.loss_type
GROUP BY ALL
