WITH rows AS (
  SELECT * EXCLUDE (empty) FROM country_indicators
  WHERE metric = 'Survival to age 65, male (% of cohort)' AND countryName IS NOT NULL
),
cells AS (
  SELECT countryName, CAST(substr(yr, 4) AS INTEGER) AS year, statistic
  FROM (UNPIVOT rows ON COLUMNS('^yr_') INTO NAME yr VALUE statistic)
  WHERE statistic IS NOT NULL
),
ind AS (SELECT countryName, year, avg(statistic) AS statistic FROM cells GROUP BY countryName, year),
country_clean AS (
  SELECT DISTINCT * FROM country_temps
  WHERE AverageTemperature IS NOT NULL AND dt > DATE '1755-09-01'
),
temps AS (
  SELECT Country, year(dt) AS year, avg(AverageTemperature) AS AvgTemp, count(*) AS months
  FROM country_clean GROUP BY Country, year(dt)
)
SELECT t.Country, make_date(i.year, 1, 1) AS Date, i.statistic, t.AvgTemp, t.months
FROM ind i JOIN temps t ON i.countryName = t.Country AND i.year = t.year
