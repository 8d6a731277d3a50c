SELECT DISTINCT * FROM state_temps WHERE AverageTemperature IS NOT NULL
