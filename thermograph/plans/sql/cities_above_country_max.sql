WITH majors AS (SELECT DISTINCT dt, City FROM major_city_temps),
city AS (
  SELECT DISTINCT c.dt, c.AverageTemperature, c.AverageTemperatureUncertainty, c.City, c.Country,
         c.Latitude, c.Longitude,
         CAST(CASE WHEN m.City IS NOT NULL THEN 1 END AS BIGINT) AS major_city
  FROM city_temps c
  LEFT JOIN majors m ON c.dt = m.dt AND c.City = m.City
  WHERE c.AverageTemperature IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY dt, City
    ORDER BY Country ASC NULLS LAST, Latitude ASC NULLS LAST, Longitude ASC NULLS LAST,
             AverageTemperature ASC NULLS LAST, AverageTemperatureUncertainty ASC NULLS LAST,
             major_city ASC NULLS LAST) AS rn
  FROM city
  WHERE dt > DATE '1755-09-01'
),
city_clean AS (
  SELECT dt, AverageTemperature, AverageTemperatureUncertainty, City, Country, Latitude, Longitude, major_city
  FROM ranked WHERE rn = 1
),
country_clean AS (
  SELECT DISTINCT * FROM country_temps
  WHERE AverageTemperature IS NOT NULL AND dt > DATE '1755-09-01'
)
SELECT City, AverageTemperature, Longitude, Latitude
FROM city_clean
WHERE AverageTemperature > (SELECT max(AverageTemperature) FROM country_clean WHERE Country = 'Meridonia')
