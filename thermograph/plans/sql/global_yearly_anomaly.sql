WITH global_month AS (
  SELECT DISTINCT dt, LandAverageTemperature FROM global_temps WHERE LandAverageTemperature IS NOT NULL
),
yearly AS (
  SELECT CAST(year(dt) AS INTEGER) AS year, avg(LandAverageTemperature) AS land_mean, count(*) AS months
  FROM global_month GROUP BY year(dt) HAVING count(*) = 12
)
SELECT year, land_mean,
       land_mean - (SELECT avg(land_mean) FROM yearly WHERE year BETWEEN 1951 AND 1980) AS anomaly,
       months
FROM yearly
