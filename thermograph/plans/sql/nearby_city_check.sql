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
), known AS (
    SELECT dt, City, Country, Latitude, Longitude, anomaly, (City, Country, Latitude, Longitude) AS place, lat, lon
    FROM located WHERE abs(lat) <= 90 AND abs(lon) <= 180
), places AS (
    SELECT DISTINCT City, Country, Latitude, Longitude, place, radians(lat) AS lat, radians(lon) AS lon FROM known
), near AS (
    SELECT a.place, b.place AS other,
        2 * 6371 * asin(sqrt(pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2))) AS km,
        row_number() OVER (PARTITION BY a.place ORDER BY round(km, 6), b.City, b.Country, b.Latitude, b.Longitude) AS n
    FROM places a JOIN places b ON a.place <> b.place
), around AS (
    SELECT near.place, k.dt, count(*) AS neighbours, median(k.anomaly) AS nearby_anomaly
    FROM near JOIN known k ON k.place = near.other WHERE n <= 10 AND km <= 1000 GROUP BY ALL
)
SELECT dt, City, Country, Latitude, Longitude, anomaly, neighbours, nearby_anomaly
FROM known JOIN around USING (dt, place) WHERE neighbours >= 3 AND abs(anomaly - nearby_anomaly) > 3
