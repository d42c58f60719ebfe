SELECT country_code,
    coalesce(string_agg(DISTINCT currency_name, ', ' ORDER BY currency_name), 'N/A') AS currencies
FROM countries_currencies NATURAL LEFT JOIN currencies
GROUP BY country_code
