WITH major AS (
  SELECT DISTINCT City, Country, dt, AverageTemperature, AverageTemperatureUncertainty FROM major_city_temps
)
SELECT m.City, m.Country, m.dt, m.AverageTemperature AS major_temp,
       m.AverageTemperatureUncertainty AS major_uncertainty,
       count(c.City) AS city_readings,
       min(abs(m.AverageTemperature - c.AverageTemperature)) AS closest_difference
FROM major m
LEFT JOIN city_temps c ON m.City = c.City AND m.Country = c.Country AND m.dt = c.dt
GROUP BY m.City, m.Country, m.dt, m.AverageTemperature, m.AverageTemperatureUncertainty
HAVING max(CASE WHEN c.City IS NOT NULL
                 AND m.AverageTemperature IS NOT DISTINCT FROM c.AverageTemperature
                 AND m.AverageTemperatureUncertainty IS NOT DISTINCT FROM c.AverageTemperatureUncertainty
                THEN 1 ELSE 0 END) = 0
