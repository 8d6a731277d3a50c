WITH global_month AS (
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
SELECT dt AS Date, LandAverageTemperature AS AvgLandTemp,
       max(LandMaxTemperature) AS AvgLandMaxTemp, min(LandMinTemperature) AS AvgLandMinTemp
FROM global_month
WHERE LandAverageTemperature IS NOT NULL AND LandMaxTemperature IS NOT NULL
  AND LandMinTemperature IS NOT NULL
GROUP BY dt, LandAverageTemperature
ORDER BY AvgLandTemp, Date
LIMIT 12
