SELECT DISTINCT region FROM countries
