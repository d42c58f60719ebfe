-- with: newest_snapshot, documents, classified, normalized, typed, gate, stored
WITH sides(is_new, table_name, country_code, code, content) AS (
    SELECT is_new, 'countries', country_code, NULL,
        json_array(country_name, official_country_name, capital, region, flag_url, area,
            population, gini)
    FROM (
        SELECT false AS is_new, * FROM countries
        UNION ALL BY NAME SELECT true AS is_new, * FROM typed_countries
    )
    UNION ALL SELECT false, table_name, NULL, code, json_array(name, symbol) FROM stored_dimensions
    UNION ALL SELECT true, table_name, NULL, code, json_array(name, symbol) FROM typed_dimensions
    UNION ALL SELECT false, table_name, country_code, code, NULL FROM stored_links
    UNION ALL SELECT true, table_name, country_code, code, NULL FROM raw_links
),
changes AS (
    SELECT table_name, country_code, code,
        CASE
            WHEN bool_and(is_new) THEN 'inserted'
            WHEN bool_and(NOT is_new) THEN 'deleted'
            WHEN count(DISTINCT content) > 1 THEN 'updated'
        END AS action
    FROM sides
    GROUP BY table_name, country_code, code
    HAVING action IS NOT NULL
)
SELECT if(passes, 'published', 'blocked') AS outcome, changes.*
FROM (SELECT coalesce(bool_and(passed), false) AS passes FROM gate) LEFT JOIN changes ON passes
