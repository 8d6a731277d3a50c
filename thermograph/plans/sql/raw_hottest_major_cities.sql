SELECT l.City, l.AverageTemperature AS CityTemp, r.AverageTemperature AS CountryTemp,
       r.Country, l.dt AS RecordingDate
FROM major_city_temps l
JOIN country_temps r ON l.dt = r.dt AND l.Country = r.Country
WHERE r.AverageTemperature IS NOT NULL
ORDER BY CityTemp DESC NULLS LAST, City, Country, RecordingDate, CountryTemp
LIMIT 12
