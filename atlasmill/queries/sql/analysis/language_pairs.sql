WITH links AS (
    SELECT country_code, language_code, count(*) OVER (PARTITION BY language_code) AS users
    FROM countries_languages
    WHERE country_code IS NOT NULL AND language_code IS NOT NULL
    GROUP BY country_code, language_code
)
SELECT a.language_code AS language_a, b.language_code AS language_b, count(*) AS shared_countries,
    count(*) / (a.users + b.users - count(*)) AS overlap
FROM links a JOIN links b ON a.country_code = b.country_code AND a.language_code < b.language_code
GROUP BY a.language_code, b.language_code, a.users, b.users
