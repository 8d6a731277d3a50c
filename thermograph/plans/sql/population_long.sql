WITH wide AS (
  SELECT * EXCLUDE (empty) FROM country_indicators
  WHERE metricCode IN ('SP.POP.TOTL', 'SP.POP.TOTL.MA.ZS', 'SP.POP.TOTL.FE.ZS', 'SP.POP.GROW', 'SP.DYN.TFRT.IN', 'SP.DYN.CBRT.IN')
)
SELECT make_date(CAST(substr(yr, 4) AS INTEGER), 1, 1) AS dt,
       countryName, countryCode, metric, metricCode, statistic
FROM (UNPIVOT wide ON COLUMNS('^yr_') INTO NAME yr VALUE statistic)
WHERE statistic IS NOT NULL
