WITH state AS (SELECT DISTINCT * FROM state_temps WHERE AverageTemperature IS NOT NULL),
country AS (SELECT DISTINCT * FROM country_temps WHERE AverageTemperature IS NOT NULL)
SELECT s.dt AS Date, s.State, avg(s.AverageTemperature) AS AvgStateTemp,
       avg(c.AverageTemperature) AS AvgCountryTemp
FROM state s JOIN country c ON s.dt = c.dt AND s.Country = c.Country
GROUP BY s.dt, s.State
ORDER BY Date, State
LIMIT 12
