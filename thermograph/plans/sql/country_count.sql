SELECT count(DISTINCT Country) AS num_countries FROM country_temps
