WITH exposure AS (SELECT DISTINCT * FROM raw_exposure),
policy AS (SELECT DISTINCT policy_number, region FROM raw_policy),
es AS (SELECT CAST(year(e.date_month) AS INTEGER) AS accident_year, p.region, SUM(e.earned_exposure) AS earned_exposure, SUM(e.earned_premium) AS earned_premium FROM exposure e LEFT JOIN policy p ON e.policy_number = p.policy_number GROUP BY 1, 2)
SELECT * FROM es
