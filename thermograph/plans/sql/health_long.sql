WITH wide AS (
  SELECT * EXCLUDE (empty) FROM country_indicators
  WHERE metricCode IN ('SH.XPD.PCAP', 'SH.XPD.TOTL.CD', 'SH.STA.OW15.ZS', 'SN.ITK.DEFC.ZS', 'SP.DYN.TO65.FE.ZS', 'SP.DYN.TO65.MA.ZS')
)
SELECT make_date(CAST(substr(yr, 4) AS INTEGER), 1, 1) AS dt,
       countryName, countryCode, metric, metricCode, statistic
FROM (UNPIVOT wide ON COLUMNS('^yr_') INTO NAME yr VALUE statistic)
WHERE statistic IS NOT NULL
