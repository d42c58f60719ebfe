-- with: feed, documents, classified, normalized
SELECT table_name, snapshot_id, ord, country_code, code FROM raw_links
UNION ALL BY NAME SELECT * FROM raw_dimensions
UNION ALL BY NAME SELECT 'countries' AS table_name, * FROM raw_countries
