SELECT date_month, CAST(is_covid_wave AS BOOLEAN) AS is_covid_wave, CAST(is_covid_lockdown AS BOOLEAN) AS is_covid_lockdown, CAST(is_weather_event AS BOOLEAN) AS is_weather_event, inflation_factor AS macro_inflation_factor, CAST(travel_boom AS BOOLEAN) AS travel_boom FROM raw_calendar
