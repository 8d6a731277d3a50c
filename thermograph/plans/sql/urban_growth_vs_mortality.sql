WITH rows AS (
  SELECT * EXCLUDE (empty) FROM country_indicators
  WHERE metricCode IN ('SP.URB.GROW', 'SP.DYN.CDRT.IN')
),
cells AS (
  SELECT countryName, metricCode, CAST(substr(yr, 4) AS INTEGER) AS year, statistic
  FROM (UNPIVOT rows ON COLUMNS('^yr_') INTO NAME yr VALUE statistic)
  WHERE statistic IS NOT NULL
),
country_clean AS (
  SELECT DISTINCT * FROM country_temps
  WHERE AverageTemperature IS NOT NULL AND dt > DATE '1755-09-01'
),
yearly AS (
  SELECT countryName, year,
         avg(CASE WHEN metricCode = 'SP.URB.GROW' THEN statistic END) AS u,
         avg(CASE WHEN metricCode = 'SP.DYN.CDRT.IN' THEN statistic END) AS d
  FROM cells
  WHERE countryName IN (SELECT Country FROM country_clean)
  GROUP BY countryName, year
),
both_years AS (SELECT * FROM yearly WHERE u IS NOT NULL AND d IS NOT NULL)
SELECT countryName, count(*) AS years,
       CASE WHEN count(*) >= 2 AND var_pop(u) > 0 AND var_pop(d) > 0 THEN corr(u, d) END AS correlation
FROM both_years
GROUP BY countryName
