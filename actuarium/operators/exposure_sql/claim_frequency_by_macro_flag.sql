WITH exposure AS (SELECT DISTINCT * FROM raw_exposure),
claims AS (SELECT DISTINCT * FROM raw_claims),
flags AS (SELECT date_month, 'is_covid_wave' AS flag_name, is_covid_wave AS v FROM raw_calendar UNION ALL SELECT date_month, 'is_covid_lockdown', is_covid_lockdown FROM raw_calendar UNION ALL SELECT date_month, 'is_weather_event', is_weather_event FROM raw_calendar UNION ALL SELECT date_month, 'travel_boom', travel_boom FROM raw_calendar)
SELECT f.flag_name, CAST(f.v AS BOOLEAN) AS flag_value, COUNT(*) AS n_months, (SELECT COUNT(DISTINCT c.claim_id) FROM claims c JOIN flags g ON g.date_month = CAST(date_trunc('month', c.accident_date) AS DATE) WHERE g.flag_name = f.flag_name AND g.v = f.v) AS n_claims, (SELECT SUM(e.earned_exposure) FROM exposure e JOIN flags g ON g.date_month = e.date_month WHERE g.flag_name = f.flag_name AND g.v = f.v) AS earned_exposure, (SELECT COUNT(DISTINCT c.claim_id) FROM claims c JOIN flags g ON g.date_month = CAST(date_trunc('month', c.accident_date) AS DATE) WHERE g.flag_name = f.flag_name AND g.v = f.v) / NULLIF((SELECT SUM(e.earned_exposure) FROM exposure e JOIN flags g ON g.date_month = e.date_month WHERE g.flag_name = f.flag_name AND g.v = f.v), 0) AS claim_frequency FROM flags f GROUP BY f.flag_name, f.v
