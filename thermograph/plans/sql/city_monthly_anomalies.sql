WITH monthly AS (
    SELECT dt, City, Country, Latitude, Longitude, avg(AverageTemperature) AS temperature
    FROM (SELECT DISTINCT * FROM city_temps WHERE AverageTemperature IS NOT NULL AND dt > DATE '1755-09-01')
    GROUP BY ALL
), normals AS (
    SELECT City, Country, Latitude, Longitude, month(dt) AS m, avg(temperature) AS normal, count(*) AS baseline_years
    FROM monthly WHERE year(dt) BETWEEN 1951 AND 1980 GROUP BY ALL
)
SELECT a.dt, a.City, a.Country, a.Latitude, a.Longitude, temperature, normal, temperature - normal AS anomaly,
    coalesce(baseline_years, 0) AS baseline_years
FROM monthly a LEFT JOIN normals n ON a.City = n.City AND a.Country = n.Country AND a.Latitude = n.Latitude
    AND a.Longitude = n.Longitude AND month(a.dt) = n.m
