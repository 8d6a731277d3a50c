WITH yearly AS (
    SELECT Country, year(dt) AS y, avg(t) AS t
    FROM (SELECT DISTINCT Country, dt, AverageTemperature AS t FROM country_temps WHERE AverageTemperature IS NOT NULL AND dt > DATE '1755-09-01')
    GROUP BY ALL HAVING count(*) = 12
), cells AS (
    SELECT countryName, metricCode, CAST(right(label, 4) AS INT) AS y, v
    FROM (UNPIVOT country_indicators ON COLUMNS('^yr_') INTO NAME label VALUE v)
), changes AS (
    SELECT b.metricCode, b.countryName, b.v - a.v AS dv, d.t - c.t AS dt, abs(b.v) AS v
    FROM cells a JOIN cells b ON a.metricCode = b.metricCode AND a.countryName = b.countryName AND b.y = a.y + 1
    JOIN yearly c ON c.Country = a.countryName AND c.y = a.y
    JOIN yearly d ON d.Country = b.countryName AND d.y = b.y
), countries AS (
    SELECT metricCode, corr(dv, dt) AS r FROM changes GROUP BY metricCode, countryName
    HAVING count(*) >= 10 AND max(dv) - min(dv) > 1e-9 * max(v) AND max(dt) - min(dt) > 1e-9
)
SELECT metricCode, count(*) AS countries, avg(r) AS mean_correlation, count(*) FILTER (r > 0) AS rising_together
FROM countries GROUP BY metricCode
