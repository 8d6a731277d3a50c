WITH state_clean AS (
  SELECT DISTINCT * FROM state_temps
  WHERE AverageTemperature IS NOT NULL AND dt > DATE '1755-09-01'
)
SELECT State, Country, CAST(year(dt) AS INTEGER) AS year, avg(AverageTemperature) AS avg_temp, count(*) AS months
FROM state_clean GROUP BY State, Country, year(dt)
