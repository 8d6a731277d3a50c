SELECT countryName, metric, yr_1972
FROM country_indicators
WHERE metricCode = 'SP.DYN.TFRT.IN'
ORDER BY yr_1972 DESC NULLS LAST, countryName, metric
