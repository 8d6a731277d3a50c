WITH state AS (SELECT DISTINCT * FROM state_temps WHERE AverageTemperature IS NOT NULL),
global_month AS (
  SELECT DISTINCT dt, LandAverageTemperature, LandAverageTemperatureUncertainty,
         CAST(LandMaxTemperature AS DECIMAL(38, 9)) AS LandMaxTemperature,
         CAST(LandMaxTemperatureUncertainty AS DECIMAL(38, 9)) AS LandMaxTemperatureUncertainty,
         CAST(LandMinTemperature AS DECIMAL(38, 9)) AS LandMinTemperature,
         CAST(LandMinTemperatureUncertainty AS DECIMAL(38, 9)) AS LandMinTemperatureUncertainty,
         CAST(LandAndOceanAverageTemperature AS DECIMAL(38, 9)) AS LandAndOceanAverageTemperature,
         CAST(LandAndOceanAverageTemperatureUncertainty AS DECIMAL(38, 9)) AS LandAndOceanAverageTemperatureUncertainty
  FROM global_temps
  WHERE LandAverageTemperature IS NOT NULL
)
SELECT s.dt AS Date, s.State, max(s.AverageTemperature) AS StateTemp,
       max(g.LandAverageTemperature) AS GlobalTemp
FROM state s JOIN global_month g ON s.dt = g.dt
WHERE s.AverageTemperatureUncertainty > (
  SELECT max(AverageTemperatureUncertainty) FROM state WHERE State = 'Sunarulto')
GROUP BY s.dt, s.State
ORDER BY Date, State
