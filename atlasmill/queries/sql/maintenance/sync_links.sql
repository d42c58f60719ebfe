-- with: newest_snapshot, documents, classified, normalized, stored
WITH wanted AS (
    SELECT table_name, country_code, code FROM raw_links SEMI JOIN first_countries USING (ord)
),
replaced AS (
    SELECT table_name, country_code, code FROM stored_links JOIN first_countries USING (country_code)
    WHERE status = 'ok' OR (status = 'bad_languages' AND dimension = 'currencies')
)
SELECT *, 'inserted' AS action FROM (SELECT * FROM wanted EXCEPT SELECT * FROM replaced)
UNION ALL
SELECT *, 'deleted' FROM (SELECT * FROM replaced EXCEPT SELECT * FROM wanted)
