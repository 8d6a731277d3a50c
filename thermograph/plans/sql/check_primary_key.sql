SELECT count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT dt, City FROM city_temps)) AS distinct_keys,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT dt, City FROM city_temps)) AS holds
FROM city_temps
