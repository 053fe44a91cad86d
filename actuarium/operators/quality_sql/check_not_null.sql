SELECT * FROM raw_claims WHERE policy_number IS NULL
