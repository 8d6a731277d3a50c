WITH majors AS (SELECT DISTINCT dt, City FROM major_city_temps),
city AS (
  SELECT DISTINCT c.dt, c.AverageTemperature, c.AverageTemperatureUncertainty, c.City, c.Country,
         c.Latitude, c.Longitude,
         CAST(CASE WHEN m.City IS NOT NULL THEN 1 END AS BIGINT) AS major_city
  FROM city_temps c
  LEFT JOIN majors m ON c.dt = m.dt AND c.City = m.City
  WHERE c.AverageTemperature IS NOT NULL
)
SELECT dt, City, count(*) AS rows, count(DISTINCT Country) AS countries
FROM city
GROUP BY dt, City
HAVING count(*) >= 2
