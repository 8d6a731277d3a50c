WITH majors AS (SELECT DISTINCT dt, City FROM major_city_temps),
city AS (
  SELECT DISTINCT c.dt, c.AverageTemperature, c.AverageTemperatureUncertainty, c.City, c.Country,
         c.Latitude, c.Longitude,
         CAST(CASE WHEN m.City IS NOT NULL THEN 1 END AS BIGINT) AS major_city
  FROM city_temps c
  LEFT JOIN majors m ON c.dt = m.dt AND c.City = m.City
  WHERE c.AverageTemperature IS NOT NULL
),
country AS (SELECT DISTINCT * FROM country_temps WHERE AverageTemperature IS NOT NULL)
SELECT l.City, l.AverageTemperature AS CityTemp, r.AverageTemperature AS CountryTemp,
       r.Country, l.dt AS RecordingDate
FROM city l JOIN country r ON l.dt = r.dt AND l.Country = r.Country
ORDER BY CityTemp DESC, City, Country, RecordingDate, CountryTemp
LIMIT 12
