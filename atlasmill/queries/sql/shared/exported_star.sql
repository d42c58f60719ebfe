-- What the deletes leave of the repaired star.
star_countries AS (
    SELECT 0 AS version, * FROM repaired_countries ANTI JOIN named_keys USING (country_code)
),
star_names AS (
    SELECT 0 AS version, country_code, d.table_name AS dimension, name
    FROM repaired_links l
    JOIN (SELECT * FROM repaired_dimensions ANTI JOIN named_keys USING (table_name, code)) d
        ON l.table_name = 'countries_' || d.table_name AND d.code = l.code
)
