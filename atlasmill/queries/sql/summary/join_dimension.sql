SELECT * FROM countries_languages NATURAL LEFT JOIN languages
