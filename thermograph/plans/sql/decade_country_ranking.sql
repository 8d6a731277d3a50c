WITH country_clean AS (
  SELECT DISTINCT * FROM country_temps
  WHERE AverageTemperature IS NOT NULL AND dt > DATE '1755-09-01'
),
per_decade AS (
  SELECT CAST(floor(year(dt) / 10) * 10 AS INTEGER) AS decade, Country,
         avg(AverageTemperature) AS avg_temp, count(*) AS months
  FROM country_clean GROUP BY 1, 2
)
SELECT decade, Country, avg_temp, months,
       CAST(rank() OVER (PARTITION BY decade ORDER BY avg_temp DESC) AS INTEGER) AS rank
FROM per_decade
