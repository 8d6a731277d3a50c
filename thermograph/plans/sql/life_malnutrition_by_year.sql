WITH rows AS (
  SELECT * EXCLUDE (empty) FROM country_indicators
  WHERE metricCode IN ('SP.DYN.LE00.IN', 'SN.ITK.DEFC.ZS')
),
cells AS (
  SELECT countryName, metricCode, make_date(CAST(substr(yr, 4) AS INTEGER), 1, 1) AS dt, statistic
  FROM (UNPIVOT rows ON COLUMNS('^yr_') INTO NAME yr VALUE statistic)
  WHERE statistic IS NOT NULL
),
country_clean AS (
  SELECT DISTINCT * FROM country_temps
  WHERE AverageTemperature IS NOT NULL AND dt > DATE '1755-09-01'
)
SELECT countryName, dt,
       avg(CASE WHEN metricCode = 'SP.DYN.LE00.IN' THEN statistic END) AS life_expectancy,
       avg(CASE WHEN metricCode = 'SN.ITK.DEFC.ZS' THEN statistic END) AS undernourished_pct
FROM cells
WHERE countryName IN (SELECT Country FROM country_clean)
GROUP BY countryName, dt
