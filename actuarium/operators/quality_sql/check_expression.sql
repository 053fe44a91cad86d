SELECT * FROM raw_policy WHERE NOT (expiration_date > inception_date)
