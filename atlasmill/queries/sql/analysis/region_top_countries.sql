SELECT region,
    (row_number() OVER (PARTITION BY region ORDER BY population DESC, country_code, country_name))
        ::INTEGER AS place,
    country_code, country_name, population
FROM (SELECT DISTINCT region, country_code, country_name, population FROM countries)
WHERE population IS NOT NULL
QUALIFY place <= 15
