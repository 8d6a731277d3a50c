WITH wide AS (
  SELECT * EXCLUDE (empty) FROM country_indicators
  WHERE metricCode IN ('SP.URB.GROW', 'SP.URB.TOTL.IN.ZS', 'SP.URB.TOTL')
)
SELECT make_date(CAST(substr(yr, 4) AS INTEGER), 1, 1) AS dt,
       countryName, countryCode, metric, metricCode, statistic
FROM (UNPIVOT wide ON COLUMNS('^yr_') INTO NAME yr VALUE statistic)
WHERE statistic IS NOT NULL
