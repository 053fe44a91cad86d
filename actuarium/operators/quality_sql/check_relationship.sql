SELECT p.* FROM raw_payments p WHERE p.claim_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_claims c WHERE c.claim_id = p.claim_id)
