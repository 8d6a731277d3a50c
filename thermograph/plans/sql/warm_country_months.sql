SELECT dt, Country, AverageTemperature
FROM country_temps
WHERE AverageTemperature > 15
ORDER BY AverageTemperature DESC, dt, Country
