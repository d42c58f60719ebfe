SELECT country_code, coalesce(capital, 'N/A') AS capital FROM countries
