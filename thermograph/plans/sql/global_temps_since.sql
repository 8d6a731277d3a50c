SELECT dt, LandAverageTemperature, LandAndOceanAverageTemperature
FROM global_temps
WHERE dt >= DATE '1830-01-01'
ORDER BY LandAverageTemperature ASC NULLS FIRST, dt
