SELECT l.City AS MajorCity_foundin_AllCities, l.AverageTemperature AS MajorCity_Data,
       r.AverageTemperature AS City_Data, l.dt AS RecordingDate
FROM major_city_temps l
JOIN city_temps r ON l.City = r.City AND l.dt = r.dt
WHERE l.AverageTemperature IS NOT NULL
ORDER BY MajorCity_Data ASC, MajorCity_foundin_AllCities, RecordingDate, City_Data ASC NULLS FIRST
LIMIT 12
