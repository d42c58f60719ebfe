-- with: stored, deletes
SELECT *, count(*) AS row_count
FROM (
    SELECT table_name, country_code, code FROM left_links
    UNION ALL SELECT table_name, NULL, code FROM left_dimensions
    UNION ALL SELECT 'countries', country_code, NULL FROM left_countries
)
GROUP BY ALL
