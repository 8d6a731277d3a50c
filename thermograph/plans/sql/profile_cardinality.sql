SELECT 'city_temps' AS table_name, 'dt' AS column_name, count(*) AS row_count, count(DISTINCT "dt") AS distinct_count FROM city_temps
UNION ALL
SELECT 'city_temps' AS table_name, 'AverageTemperature' AS column_name, count(*) AS row_count, count(DISTINCT "AverageTemperature") AS distinct_count FROM city_temps
UNION ALL
SELECT 'city_temps' AS table_name, 'AverageTemperatureUncertainty' AS column_name, count(*) AS row_count, count(DISTINCT "AverageTemperatureUncertainty") AS distinct_count FROM city_temps
UNION ALL
SELECT 'city_temps' AS table_name, 'City' AS column_name, count(*) AS row_count, count(DISTINCT "City") AS distinct_count FROM city_temps
UNION ALL
SELECT 'city_temps' AS table_name, 'Country' AS column_name, count(*) AS row_count, count(DISTINCT "Country") AS distinct_count FROM city_temps
UNION ALL
SELECT 'city_temps' AS table_name, 'Latitude' AS column_name, count(*) AS row_count, count(DISTINCT "Latitude") AS distinct_count FROM city_temps
UNION ALL
SELECT 'city_temps' AS table_name, 'Longitude' AS column_name, count(*) AS row_count, count(DISTINCT "Longitude") AS distinct_count FROM city_temps
UNION ALL
SELECT 'major_city_temps' AS table_name, 'dt' AS column_name, count(*) AS row_count, count(DISTINCT "dt") AS distinct_count FROM major_city_temps
UNION ALL
SELECT 'major_city_temps' AS table_name, 'AverageTemperature' AS column_name, count(*) AS row_count, count(DISTINCT "AverageTemperature") AS distinct_count FROM major_city_temps
UNION ALL
SELECT 'major_city_temps' AS table_name, 'AverageTemperatureUncertainty' AS column_name, count(*) AS row_count, count(DISTINCT "AverageTemperatureUncertainty") AS distinct_count FROM major_city_temps
UNION ALL
SELECT 'major_city_temps' AS table_name, 'City' AS column_name, count(*) AS row_count, count(DISTINCT "City") AS distinct_count FROM major_city_temps
UNION ALL
SELECT 'major_city_temps' AS table_name, 'Country' AS column_name, count(*) AS row_count, count(DISTINCT "Country") AS distinct_count FROM major_city_temps
UNION ALL
SELECT 'major_city_temps' AS table_name, 'Latitude' AS column_name, count(*) AS row_count, count(DISTINCT "Latitude") AS distinct_count FROM major_city_temps
UNION ALL
SELECT 'major_city_temps' AS table_name, 'Longitude' AS column_name, count(*) AS row_count, count(DISTINCT "Longitude") AS distinct_count FROM major_city_temps
UNION ALL
SELECT 'state_temps' AS table_name, 'dt' AS column_name, count(*) AS row_count, count(DISTINCT "dt") AS distinct_count FROM state_temps
UNION ALL
SELECT 'state_temps' AS table_name, 'AverageTemperature' AS column_name, count(*) AS row_count, count(DISTINCT "AverageTemperature") AS distinct_count FROM state_temps
UNION ALL
SELECT 'state_temps' AS table_name, 'AverageTemperatureUncertainty' AS column_name, count(*) AS row_count, count(DISTINCT "AverageTemperatureUncertainty") AS distinct_count FROM state_temps
UNION ALL
SELECT 'state_temps' AS table_name, 'State' AS column_name, count(*) AS row_count, count(DISTINCT "State") AS distinct_count FROM state_temps
UNION ALL
SELECT 'state_temps' AS table_name, 'Country' AS column_name, count(*) AS row_count, count(DISTINCT "Country") AS distinct_count FROM state_temps
UNION ALL
SELECT 'country_temps' AS table_name, 'dt' AS column_name, count(*) AS row_count, count(DISTINCT "dt") AS distinct_count FROM country_temps
UNION ALL
SELECT 'country_temps' AS table_name, 'AverageTemperature' AS column_name, count(*) AS row_count, count(DISTINCT "AverageTemperature") AS distinct_count FROM country_temps
UNION ALL
SELECT 'country_temps' AS table_name, 'AverageTemperatureUncertainty' AS column_name, count(*) AS row_count, count(DISTINCT "AverageTemperatureUncertainty") AS distinct_count FROM country_temps
UNION ALL
SELECT 'country_temps' AS table_name, 'Country' AS column_name, count(*) AS row_count, count(DISTINCT "Country") AS distinct_count FROM country_temps
UNION ALL
SELECT 'global_temps' AS table_name, 'dt' AS column_name, count(*) AS row_count, count(DISTINCT "dt") AS distinct_count FROM global_temps
UNION ALL
SELECT 'global_temps' AS table_name, 'LandAverageTemperature' AS column_name, count(*) AS row_count, count(DISTINCT "LandAverageTemperature") AS distinct_count FROM global_temps
UNION ALL
SELECT 'global_temps' AS table_name, 'LandAverageTemperatureUncertainty' AS column_name, count(*) AS row_count, count(DISTINCT "LandAverageTemperatureUncertainty") AS distinct_count FROM global_temps
UNION ALL
SELECT 'global_temps' AS table_name, 'LandMaxTemperature' AS column_name, count(*) AS row_count, count(DISTINCT "LandMaxTemperature") AS distinct_count FROM global_temps
UNION ALL
SELECT 'global_temps' AS table_name, 'LandMaxTemperatureUncertainty' AS column_name, count(*) AS row_count, count(DISTINCT "LandMaxTemperatureUncertainty") AS distinct_count FROM global_temps
UNION ALL
SELECT 'global_temps' AS table_name, 'LandMinTemperature' AS column_name, count(*) AS row_count, count(DISTINCT "LandMinTemperature") AS distinct_count FROM global_temps
UNION ALL
SELECT 'global_temps' AS table_name, 'LandMinTemperatureUncertainty' AS column_name, count(*) AS row_count, count(DISTINCT "LandMinTemperatureUncertainty") AS distinct_count FROM global_temps
UNION ALL
SELECT 'global_temps' AS table_name, 'LandAndOceanAverageTemperature' AS column_name, count(*) AS row_count, count(DISTINCT "LandAndOceanAverageTemperature") AS distinct_count FROM global_temps
UNION ALL
SELECT 'global_temps' AS table_name, 'LandAndOceanAverageTemperatureUncertainty' AS column_name, count(*) AS row_count, count(DISTINCT "LandAndOceanAverageTemperatureUncertainty") AS distinct_count FROM global_temps
