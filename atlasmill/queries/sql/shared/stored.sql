table_names(table_name) AS (
    VALUES ('countries'), ('currencies'), ('languages'), ('countries_currencies'),
        ('countries_languages')
),
stored_dimensions(table_name, code, name, symbol) AS (
    SELECT 'currencies', * FROM currencies
    UNION ALL SELECT 'languages', *, NULL FROM languages
),
stored_links(table_name, dimension, country_code, code) AS (
    SELECT 'countries_currencies', 'currencies', * FROM countries_currencies
    UNION ALL SELECT 'countries_languages', 'languages', * FROM countries_languages
),
stored_rows(table_name, country_code, code, has_null_key, content) AS (
    SELECT 'countries', country_code, NULL, country_code IS NULL, to_json(c) FROM countries c
    UNION ALL SELECT table_name, NULL, code, code IS NULL, to_json(d) FROM stored_dimensions d
    UNION ALL SELECT table_name, country_code, code, country_code IS NULL OR code IS NULL, to_json(l)
    FROM stored_links l
),
orphans AS (
    SELECT table_name, 'fk_countries' AS rule_name, country_code, code
    FROM stored_links ANTI JOIN countries USING (country_code)
    WHERE country_code IS NOT NULL
    UNION ALL
    SELECT table_name, 'fk_' || dimension, country_code, code
    FROM stored_links l ANTI JOIN stored_dimensions d ON d.table_name = dimension AND d.code = l.code
    WHERE code IS NOT NULL
)
