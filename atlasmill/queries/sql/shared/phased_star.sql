-- Version 0 is the stored star, 1 what the deletes leave of it, and 2 a snapshot that passes.
star_countries AS (
    SELECT 0 AS version, * FROM countries
    UNION ALL SELECT 1, * FROM left_countries
    UNION ALL
    SELECT 2, * EXCLUDE (snapshot_id, ord, misfits) FROM typed_countries
    WHERE (SELECT passed FROM gate)
),
star_names AS (
    SELECT 0 AS version, country_code, dimension, name
    FROM stored_links l JOIN stored_dimensions d ON d.table_name = dimension AND d.code = l.code
    UNION ALL
    SELECT 1, country_code, dimension, name
    FROM left_links l JOIN left_dimensions d ON d.table_name = dimension AND d.code = l.code
    UNION ALL
    SELECT 2, country_code, dimension, d.name
    FROM raw_links l JOIN typed_dimensions d ON d.table_name = dimension AND d.code = l.code
)
