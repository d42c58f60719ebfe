-- Version 0 is the stored star, and version 1 what the deletes leave of it.
star_countries AS (SELECT 0 AS version, * FROM countries UNION ALL SELECT 1, * FROM left_countries),
star_names AS (
    SELECT 0 AS version, country_code, dimension, name
    FROM stored_links l JOIN stored_dimensions d ON d.table_name = dimension AND d.code = l.code
    UNION ALL
    SELECT 1, country_code, dimension, name
    FROM left_links l JOIN left_dimensions d ON d.table_name = dimension AND d.code = l.code
)
