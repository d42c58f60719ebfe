-- with: stored, repaired
SELECT table_name, country_code, code, NULL AS name FROM repaired_links
UNION ALL SELECT table_name, NULL, code, name FROM repaired_dimensions
UNION ALL SELECT 'countries', country_code, NULL, country_name FROM repaired_countries
