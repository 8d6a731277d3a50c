SELECT DISTINCT State FROM state_temps WHERE Country = 'Meridonia'
