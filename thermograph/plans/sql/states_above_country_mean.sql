WITH state_clean AS (
  SELECT DISTINCT * FROM state_temps
  WHERE AverageTemperature IS NOT NULL AND dt > DATE '1755-09-01'
)
SELECT dt, AverageTemperature
FROM state_clean
WHERE AverageTemperature > (SELECT avg(AverageTemperature) FROM state_clean WHERE Country = 'Meridonia')
