SELECT DISTINCT * FROM state_temps
WHERE AverageTemperature IS NOT NULL AND dt > DATE '1755-09-01'
