WITH state_clean AS (
  SELECT DISTINCT * FROM state_temps
  WHERE AverageTemperature IS NOT NULL AND dt > DATE '1755-09-01'
)
SELECT dt AS Date, State, Country, max(AverageTemperature) AS AvgTemp,
       max(AverageTemperatureUncertainty) AS AvgTempUncertainty
FROM state_clean
GROUP BY dt, State, Country
HAVING max(dt) > DATE '1999-12-31'
ORDER BY Date, State, Country
