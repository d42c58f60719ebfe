repaired_countries AS (
    SELECT * FROM (SELECT DISTINCT * FROM countries)
    WHERE country_code IS NOT NULL
        AND (area <= 0 OR population < 0 OR gini NOT BETWEEN 0 AND 100) IS NOT TRUE
    QUALIFY count(*) OVER (PARTITION BY country_code) = 1
),
repaired_dimensions AS (
    SELECT * FROM (SELECT DISTINCT * FROM stored_dimensions)
    WHERE code IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY table_name, code) = 1
),
repaired_links AS (
    SELECT DISTINCT table_name, country_code, code FROM stored_links l
    SEMI JOIN repaired_countries USING (country_code)
    SEMI JOIN repaired_dimensions d ON d.table_name = l.dimension AND d.code = l.code
)
