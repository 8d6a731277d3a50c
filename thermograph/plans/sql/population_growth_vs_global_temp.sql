WITH rows AS (
  SELECT * EXCLUDE (empty) FROM country_indicators WHERE metricCode = 'SP.POP.GROW'
),
cells AS (
  SELECT CAST(substr(yr, 4) AS INTEGER) AS year, statistic
  FROM (UNPIVOT rows ON COLUMNS('^yr_') INTO NAME yr VALUE statistic)
  WHERE statistic IS NOT NULL
),
growth AS (SELECT year, avg(statistic) AS avg_growth FROM cells GROUP BY year),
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
),
land AS (
  SELECT year(dt) AS year, avg(LandAverageTemperature) AS avg_land_temp, count(*) AS months
  FROM global_month GROUP BY year(dt)
)
SELECT make_date(g.year, 1, 1) AS dt, g.avg_growth, l.avg_land_temp, l.months
FROM growth g JOIN land l ON g.year = l.year
