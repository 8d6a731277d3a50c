WITH wide AS (
  SELECT * EXCLUDE (empty) FROM country_indicators WHERE metricCode IN ('SP.DYN.TO65.MA.ZS', 'SP.DYN.TO65.FE.ZS', 'SP.DYN.IMRT.IN', 'SP.DYN.AMRT.MA', 'SP.DYN.AMRT.FE', 'SP.DYN.LE00.IN', 'SP.DYN.LE00.MA.IN', 'SP.DYN.LE00.FE.IN', 'SP.DYN.CDRT.IN')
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
SELECT c.Country, l.dt AS Date, avg(l.statistic) AS CrudeDeathRate, avg(c.AverageTemperature) AS AvgTemp
FROM long l JOIN country_clean c ON l.countryName = c.Country
WHERE l.metric = 'Death rate, crude (per 1,000 people)' AND l.countryName IS NOT NULL 
GROUP BY c.Country, l.dt
ORDER BY Date, Country
LIMIT 12
