SELECT * EXCLUDE (country_code), list_sort(list_distinct(list(country_code))) AS country_codes,
    count(*) AS row_count
FROM countries
GROUP BY ALL
HAVING count(DISTINCT country_code) > 1
