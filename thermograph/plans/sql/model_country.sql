SELECT DISTINCT * FROM country_temps WHERE AverageTemperature IS NOT NULL
