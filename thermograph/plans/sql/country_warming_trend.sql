WITH country_clean AS (
  SELECT DISTINCT * FROM country_temps
  WHERE AverageTemperature IS NOT NULL AND dt > DATE '1755-09-01'
),
yearly AS (
  SELECT Country, CAST(year(dt) AS INTEGER) AS year, avg(AverageTemperature) AS m
  FROM country_clean GROUP BY Country, year(dt) HAVING count(*) = 12
)
SELECT Country, count(*) AS full_years, min(year) AS first_year, max(year) AS last_year,
       CASE WHEN count(*) >= 2 THEN 100 * regr_slope(m, CAST(year AS DOUBLE)) END AS slope_per_century
FROM yearly GROUP BY Country
