WITH RECURSIVE links AS (
    SELECT DISTINCT * FROM countries_languages
    SEMI JOIN countries USING (country_code) SEMI JOIN languages USING (language_code)
),
commonest AS (SELECT language_code FROM links GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
steps AS (
    SELECT DISTINCT a.language_code, b.language_code AS neighbour
    FROM links a JOIN links b USING (country_code)
),
distances(language_code, distance) USING KEY (language_code) AS (
    SELECT language_code, 0 FROM commonest
    UNION ALL
    SELECT DISTINCT neighbour, distance + 1 FROM distances JOIN steps USING (language_code)
    WHERE neighbour NOT IN (SELECT language_code FROM recurring.distances)
)
SELECT country_code, (SELECT language_code FROM commonest) AS start_language, min(distance) AS hops
FROM countries LEFT JOIN links USING (country_code) LEFT JOIN distances USING (language_code)
WHERE country_code IS NOT NULL
GROUP BY country_code
