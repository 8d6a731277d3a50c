WITH monthly AS (
    SELECT dt, City, Country, Latitude, Longitude, avg(AverageTemperature) AS temperature
    FROM (SELECT DISTINCT * FROM city_temps WHERE AverageTemperature IS NOT NULL AND dt > DATE '1755-09-01')
    GROUP BY ALL
), normals AS (
    SELECT City, Country, Latitude, Longitude, month(dt) AS m, avg(temperature) AS normal, count(*) AS baseline_years
    FROM monthly WHERE year(dt) BETWEEN 1951 AND 1980 GROUP BY ALL
), located AS (
    SELECT a.*, temperature - normal AS anomaly,
        try_cast(left(a.Latitude, -1) AS DOUBLE) * CASE right(a.Latitude, 1) WHEN 'N' THEN 1 WHEN 'S' THEN -1 END AS lat,
        try_cast(left(a.Longitude, -1) AS DOUBLE) * CASE right(a.Longitude, 1) WHEN 'E' THEN 1 WHEN 'W' THEN -1 END AS lon
    FROM monthly a LEFT JOIN normals n ON a.City = n.City AND a.Country = n.Country AND a.Latitude = n.Latitude
    AND a.Longitude = n.Longitude AND month(a.dt) = n.m
    WHERE normal IS NOT NULL
), cells AS (
    SELECT dt, least(floor(lat / 5) * 5, 85) AS south, floor(lon / 5) * 5 AS west, avg(anomaly) AS anomaly, count(*) AS places
    FROM located WHERE abs(lat) <= 90 AND abs(lon) <= 180 GROUP BY ALL
), months AS (
    SELECT dt, count(*) AS cells, CAST(sum(places) AS BIGINT) AS places,
        sum(anomaly * (sin(radians(south + 5)) - sin(radians(south)))) / sum(sin(radians(south + 5)) - sin(radians(south))) AS city_anomaly
    FROM cells GROUP BY dt
), globe AS (
    SELECT g.dt, g.LandAverageTemperature - n.normal AS global_anomaly
    FROM global_temps g JOIN (
        SELECT month(dt) AS m, avg(LandAverageTemperature) AS normal FROM global_temps WHERE year(dt) BETWEEN 1951 AND 1980 GROUP BY m
    ) n ON month(g.dt) = n.m
)
SELECT m.*, global_anomaly, city_anomaly - global_anomaly AS difference FROM months m LEFT JOIN globe USING (dt)
