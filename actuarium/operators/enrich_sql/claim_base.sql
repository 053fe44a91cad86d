WITH claims AS (SELECT DISTINCT * FROM raw_claims),
policy AS (SELECT DISTINCT policy_number, region FROM raw_policy)
SELECT c.claim_id, md5(c.claim_id) AS claim_key, c.policy_number, c.accident_date, c.reported_date, CAST(year(c.accident_date) AS INTEGER) AS accident_year, CAST(date_trunc('month', c.accident_date) AS DATE) AS accident_month, c.loss_type, c.claimant_age, p.region, CAST(cal.is_covid_wave AS BOOLEAN) AS covid_wave_flag, CAST(cal.is_covid_lockdown AS BOOLEAN) AS covid_lockdown_flag, CAST(cal.is_weather_event AS BOOLEAN) AS weather_event_flag, CAST(cal.travel_boom AS BOOLEAN) AS travel_boom_flag FROM claims c LEFT JOIN policy p ON c.policy_number = p.policy_number LEFT JOIN raw_calendar cal ON cal.date_month = CAST(date_trunc('month', c.accident_date) AS DATE)
