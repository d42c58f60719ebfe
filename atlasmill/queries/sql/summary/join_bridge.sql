SELECT * FROM countries NATURAL LEFT JOIN countries_currencies
