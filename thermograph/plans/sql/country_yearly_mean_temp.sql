WITH country_clean AS (
  SELECT DISTINCT * FROM country_temps
  WHERE AverageTemperature IS NOT NULL AND dt > DATE '1755-09-01'
)
SELECT Country, CAST(year(dt) AS INTEGER) AS year, avg(AverageTemperature) AS avg_temp, count(*) AS months
FROM country_clean
GROUP BY Country, year(dt)
