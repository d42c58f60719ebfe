SELECT country_code, language_code, count(*) AS row_count, 1::BIGINT AS distinct_rows,
    if(country_code IS NULL OR language_code IS NULL, 'null_key', 'repeated_key') AS problem
FROM countries_languages
GROUP BY country_code, language_code
HAVING problem = 'null_key' OR count(*) > 1
