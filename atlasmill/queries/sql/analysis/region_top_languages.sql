WITH members AS (
    SELECT region, country_code, count(*) OVER (PARTITION BY region) AS size
    FROM countries
    WHERE country_code IS NOT NULL
    GROUP BY region, country_code
),
users AS (
    SELECT region, language_code, min(language_name) AS language_name,
        count(DISTINCT country_code) AS country_count, country_count / size AS share
    FROM members NATURAL JOIN countries_languages NATURAL JOIN languages
    GROUP BY region, size, language_code
)
SELECT region,
    (row_number() OVER (PARTITION BY region ORDER BY country_count DESC, language_code))::INTEGER
        AS place,
    * EXCLUDE (region)
FROM users
QUALIFY place <= 5
