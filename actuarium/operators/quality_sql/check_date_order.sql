SELECT * FROM raw_claims WHERE accident_date > reported_date
