SELECT country_code, count(*) AS row_count, count(DISTINCT c) AS distinct_rows,
    if(country_code IS NULL, 'null_key', 'repeated_key') AS problem
FROM countries c
GROUP BY country_code
HAVING country_code IS NULL OR count(*) > 1
