WITH readings AS (
    SELECT * RENAME (AverageTemperature AS t, AverageTemperatureUncertainty AS u)
    FROM (SELECT * FROM city_temps UNION SELECT * FROM major_city_temps)
    WHERE AverageTemperature IS NOT NULL AND dt > DATE '1755-09-01'
), contradicted AS (
    SELECT DISTINCT a.dt, a.City, a.Country, a.Latitude, a.Longitude
    FROM readings a JOIN readings b ON a.dt = b.dt AND a.City = b.City AND a.Country = b.Country
        AND a.Latitude = b.Latitude AND a.Longitude = b.Longitude
    WHERE round(a.t - b.t, 6) > round(greatest(coalesce(a.u, 0), 0) + greatest(coalesce(b.u, 0), 0), 6)
)
SELECT r.dt, r.City, r.Country, r.Latitude, r.Longitude,
    CASE WHEN count(*) FILTER (u > 0) > 0 THEN sum(t / (u * u)) FILTER (u > 0) / sum(1 / (u * u)) FILTER (u > 0) ELSE avg(t) END AS temperature,
    count(*) AS readings, max(t) - min(t) AS spread, bool_or(c.dt IS NOT NULL) AS conflict
FROM readings r LEFT JOIN contradicted c ON r.dt = c.dt AND r.City = c.City AND r.Country = c.Country
    AND r.Latitude = c.Latitude AND r.Longitude = c.Longitude
GROUP BY ALL
