SELECT City, Country, avg(AverageTemperature) AS TotalAvg
FROM city_temps
WHERE Country IN ('Meridonia')
GROUP BY City, Country
ORDER BY TotalAvg ASC NULLS FIRST, City, Country
