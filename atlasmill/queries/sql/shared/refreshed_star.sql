-- Version 0 is the stored star. Version 1 exists if the snapshot passes the gate.
star_countries AS (
    SELECT 0 AS version, * FROM countries
    UNION ALL
    SELECT 1, * EXCLUDE (snapshot_id, ord, misfits) FROM typed_countries
    WHERE (SELECT passed FROM gate)
),
star_names AS (
    SELECT 0 AS version, country_code, dimension, name
    FROM stored_links l JOIN stored_dimensions d ON d.table_name = dimension AND d.code = l.code
    UNION ALL
    SELECT 1, country_code, dimension, d.name
    FROM raw_links l JOIN typed_dimensions d ON d.table_name = dimension AND d.code = l.code
)
