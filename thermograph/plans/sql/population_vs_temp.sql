WITH wide AS (
  SELECT * EXCLUDE (empty) FROM country_indicators WHERE metricCode IN ('SP.POP.TOTL', 'SP.POP.TOTL.MA.ZS', 'SP.POP.TOTL.FE.ZS', 'SP.POP.GROW', 'SP.DYN.TFRT.IN', 'SP.DYN.CBRT.IN')
),
long AS (
  SELECT make_date(CAST(substr(yr, 4) AS INTEGER), 1, 1) AS dt,
         countryName, countryCode, metric, metricCode, statistic
  FROM (UNPIVOT wide ON COLUMNS('^yr_') INTO NAME yr VALUE statistic)
  WHERE statistic IS NOT NULL
),
country_clean AS (
  SELECT DISTINCT * FROM country_temps
  WHERE AverageTemperature IS NOT NULL AND dt > DATE '1755-09-01'
)
SELECT c.Country, l.dt AS Date, avg(l.statistic) AS TotalPopulation, avg(c.AverageTemperature) AS AvgTemp
FROM long l JOIN country_clean c ON l.countryName = c.Country
WHERE l.metric = 'Population, total' AND l.countryName IS NOT NULL AND c.Country = 'Meridonia'
GROUP BY c.Country, l.dt
ORDER BY Date, TotalPopulation, Country
LIMIT 12
