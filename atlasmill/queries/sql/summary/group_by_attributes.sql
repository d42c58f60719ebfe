SELECT * EXCLUDE (country_code), count(*) AS row_count FROM countries GROUP BY ALL
