flat_star AS (
    SELECT c.*, money.* EXCLUDE (country_code), speech.* EXCLUDE (country_code)
    FROM countries c
    LEFT JOIN (SELECT * FROM countries_currencies NATURAL LEFT JOIN currencies) money
        ON money.country_code = c.country_code
    LEFT JOIN (SELECT * FROM countries_languages NATURAL LEFT JOIN languages) speech
        ON speech.country_code = c.country_code
)
