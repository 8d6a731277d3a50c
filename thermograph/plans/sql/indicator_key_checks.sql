WITH
urban_wide AS (SELECT * FROM country_indicators WHERE metricCode IN ('SP.URB.GROW', 'SP.URB.TOTL.IN.ZS', 'SP.URB.TOTL')),
urban_long AS (
  SELECT make_date(CAST(substr(yr, 4) AS INTEGER), 1, 1) AS dt, countryName, countryCode, metric, metricCode, statistic
  FROM (UNPIVOT (SELECT * EXCLUDE (empty) FROM urban_wide) ON COLUMNS('^yr_') INTO NAME yr VALUE statistic)
  WHERE statistic IS NOT NULL
),
life_wide AS (SELECT * FROM country_indicators WHERE metricCode IN ('SP.DYN.TO65.MA.ZS', 'SP.DYN.TO65.FE.ZS', 'SP.DYN.IMRT.IN', 'SP.DYN.AMRT.MA', 'SP.DYN.AMRT.FE', 'SP.DYN.LE00.IN', 'SP.DYN.LE00.MA.IN', 'SP.DYN.LE00.FE.IN', 'SP.DYN.CDRT.IN')),
life_long AS (
  SELECT make_date(CAST(substr(yr, 4) AS INTEGER), 1, 1) AS dt, countryName, countryCode, metric, metricCode, statistic
  FROM (UNPIVOT (SELECT * EXCLUDE (empty) FROM life_wide) ON COLUMNS('^yr_') INTO NAME yr VALUE statistic)
  WHERE statistic IS NOT NULL
),
population_wide AS (SELECT * FROM country_indicators WHERE metricCode IN ('SP.POP.TOTL', 'SP.POP.TOTL.MA.ZS', 'SP.POP.TOTL.FE.ZS', 'SP.POP.GROW', 'SP.DYN.TFRT.IN', 'SP.DYN.CBRT.IN')),
population_long AS (
  SELECT make_date(CAST(substr(yr, 4) AS INTEGER), 1, 1) AS dt, countryName, countryCode, metric, metricCode, statistic
  FROM (UNPIVOT (SELECT * EXCLUDE (empty) FROM population_wide) ON COLUMNS('^yr_') INTO NAME yr VALUE statistic)
  WHERE statistic IS NOT NULL
),
health_wide AS (SELECT * FROM country_indicators WHERE metricCode IN ('SH.XPD.PCAP', 'SH.XPD.TOTL.CD', 'SH.STA.OW15.ZS', 'SN.ITK.DEFC.ZS', 'SP.DYN.TO65.FE.ZS', 'SP.DYN.TO65.MA.ZS')),
health_long AS (
  SELECT make_date(CAST(substr(yr, 4) AS INTEGER), 1, 1) AS dt, countryName, countryCode, metric, metricCode, statistic
  FROM (UNPIVOT (SELECT * EXCLUDE (empty) FROM health_wide) ON COLUMNS('^yr_') INTO NAME yr VALUE statistic)
  WHERE statistic IS NOT NULL
),
checks AS (
SELECT 'urban_wide' AS table_name, 'primary_key' AS check_kind, 'countryName,metricCode' AS key_columns, count(*) AS total_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT countryName,metricCode FROM urban_wide)) AS bad_rows FROM urban_wide
UNION ALL
SELECT 'urban_long' AS table_name, 'primary_key' AS check_kind, 'dt,countryName,metricCode' AS key_columns, count(*) AS total_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT dt,countryName,metricCode FROM urban_long)) AS bad_rows FROM urban_long
UNION ALL
SELECT 'life_wide' AS table_name, 'primary_key' AS check_kind, 'countryName,metricCode' AS key_columns, count(*) AS total_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT countryName,metricCode FROM life_wide)) AS bad_rows FROM life_wide
UNION ALL
SELECT 'life_long' AS table_name, 'primary_key' AS check_kind, 'dt,countryName,metricCode' AS key_columns, count(*) AS total_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT dt,countryName,metricCode FROM life_long)) AS bad_rows FROM life_long
UNION ALL
SELECT 'population_wide' AS table_name, 'primary_key' AS check_kind, 'countryName,metricCode' AS key_columns, count(*) AS total_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT countryName,metricCode FROM population_wide)) AS bad_rows FROM population_wide
UNION ALL
SELECT 'population_long' AS table_name, 'primary_key' AS check_kind, 'dt,countryName,metricCode' AS key_columns, count(*) AS total_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT dt,countryName,metricCode FROM population_long)) AS bad_rows FROM population_long
UNION ALL
SELECT 'health_wide' AS table_name, 'primary_key' AS check_kind, 'countryName,metricCode' AS key_columns, count(*) AS total_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT countryName,metricCode FROM health_wide)) AS bad_rows FROM health_wide
UNION ALL
SELECT 'health_long' AS table_name, 'primary_key' AS check_kind, 'dt,countryName,metricCode' AS key_columns, count(*) AS total_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT dt,countryName,metricCode FROM health_long)) AS bad_rows FROM health_long
UNION ALL
SELECT 'health_wide' AS table_name, 'foreign_key' AS check_kind, 'countryName' AS key_columns, count(*) AS total_rows, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM population_wide p WHERE p.countryName = c.countryName)) AS bad_rows FROM health_wide c
UNION ALL
SELECT 'health_long' AS table_name, 'foreign_key' AS check_kind, 'countryName' AS key_columns, count(*) AS total_rows, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM population_wide p WHERE p.countryName = c.countryName)) AS bad_rows FROM health_long c
UNION ALL
SELECT 'life_wide' AS table_name, 'foreign_key' AS check_kind, 'countryName' AS key_columns, count(*) AS total_rows, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM population_wide p WHERE p.countryName = c.countryName)) AS bad_rows FROM life_wide c
UNION ALL
SELECT 'life_long' AS table_name, 'foreign_key' AS check_kind, 'countryName' AS key_columns, count(*) AS total_rows, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM population_wide p WHERE p.countryName = c.countryName)) AS bad_rows FROM life_long c
UNION ALL
SELECT 'urban_wide' AS table_name, 'foreign_key' AS check_kind, 'countryName' AS key_columns, count(*) AS total_rows, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM population_wide p WHERE p.countryName = c.countryName)) AS bad_rows FROM urban_wide c
UNION ALL
SELECT 'urban_long' AS table_name, 'foreign_key' AS check_kind, 'countryName' AS key_columns, count(*) AS total_rows, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM population_wide p WHERE p.countryName = c.countryName)) AS bad_rows FROM urban_long c
)
SELECT table_name, check_kind, key_columns, total_rows, bad_rows, bad_rows = 0 AS holds FROM checks
