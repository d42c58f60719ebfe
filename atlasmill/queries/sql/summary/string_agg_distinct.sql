SELECT country_code,
    coalesce(string_agg(DISTINCT language_name, ', ' ORDER BY language_name), '') AS languages
FROM countries_languages NATURAL LEFT JOIN languages
GROUP BY country_code
