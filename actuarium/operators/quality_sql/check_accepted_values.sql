SELECT loss_type AS value, COUNT(*) AS n_rows FROM raw_claims WHERE loss_type IS NOT NULL AND loss_type NOT IN ('collision', 'bodily', 'glass', 'theft') GROUP BY 1
