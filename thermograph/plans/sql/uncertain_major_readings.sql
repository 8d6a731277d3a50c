SELECT dt, AverageTemperatureUncertainty, City
FROM major_city_temps
WHERE AverageTemperatureUncertainty > 1
ORDER BY AverageTemperatureUncertainty DESC, dt, City
