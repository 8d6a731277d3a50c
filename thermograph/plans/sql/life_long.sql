WITH wide AS (
  SELECT * EXCLUDE (empty) FROM country_indicators
  WHERE metricCode IN ('SP.DYN.TO65.MA.ZS', 'SP.DYN.TO65.FE.ZS', 'SP.DYN.IMRT.IN', 'SP.DYN.AMRT.MA', 'SP.DYN.AMRT.FE', 'SP.DYN.LE00.IN', 'SP.DYN.LE00.MA.IN', 'SP.DYN.LE00.FE.IN', 'SP.DYN.CDRT.IN')
)
SELECT make_date(CAST(substr(yr, 4) AS INTEGER), 1, 1) AS dt,
       countryName, countryCode, metric, metricCode, statistic
FROM (UNPIVOT wide ON COLUMNS('^yr_') INTO NAME yr VALUE statistic)
WHERE statistic IS NOT NULL
