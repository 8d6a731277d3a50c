SELECT avg(AverageTemperatureUncertainty) AS TemperatureUncertainty, State, Country
FROM state_temps
WHERE Country = 'Meridonia'
GROUP BY State, Country
ORDER BY TemperatureUncertainty ASC NULLS FIRST, State
