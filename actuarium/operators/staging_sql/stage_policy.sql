SELECT policy_number, inception_date, CAST(policy_holder_id AS BIGINT) AS policy_holder_id, premium_amount, region, expiration_date, md5(policy_number) AS policy_key FROM raw_policy
