WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY country_code) = 1 AS is_sole
    FROM (SELECT DISTINCT * FROM countries_currencies SEMI JOIN currencies USING (currency_code))
    JOIN (SELECT country_code, greatest(max(population), 0) AS people FROM countries GROUP BY ALL)
        USING (country_code)
)
SELECT currency_code, currency_name, count(country_code) AS country_count,
    coalesce(sum(people), 0)::BIGINT AS population, count(*) FILTER (is_sole) AS sole_count
FROM (SELECT currency_code, min(currency_name) AS currency_name FROM currencies GROUP BY ALL)
LEFT JOIN uses USING (currency_code)
WHERE currency_code IS NOT NULL
GROUP BY ALL
