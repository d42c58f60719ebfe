SELECT country_code, count(currency_name) AS named_links
FROM countries_currencies NATURAL LEFT JOIN currencies
GROUP BY country_code
