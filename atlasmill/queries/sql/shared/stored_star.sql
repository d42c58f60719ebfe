star_countries AS (SELECT 0 AS version, * FROM countries),
star_names AS (
    SELECT 0 AS version, country_code, dimension, name
    FROM stored_links l JOIN stored_dimensions d ON d.table_name = dimension AND d.code = l.code
)
