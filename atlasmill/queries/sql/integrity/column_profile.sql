WITH cells AS (
    SELECT 'countries' AS table_name, to_json(t) AS content FROM countries t
    UNION ALL SELECT 'currencies', to_json(t) FROM currencies t
    UNION ALL SELECT 'languages', to_json(t) FROM languages t
    UNION ALL SELECT 'countries_currencies', to_json(t) FROM countries_currencies t
    UNION ALL SELECT 'countries_languages', to_json(t) FROM countries_languages t
),
stored_columns AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN
        ('countries', 'currencies', 'languages', 'countries_currencies', 'countries_languages')
)
SELECT table_name, column_name, count(content) AS row_count,
    count(content) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
    if(is_text, count(*) FILTER (value = ''), NULL) AS empty_count,
    if(is_text, max(length(value)), NULL)::INTEGER AS max_length
FROM (
    SELECT *, content ->> column_name AS value FROM stored_columns LEFT JOIN cells USING (table_name)
)
GROUP BY table_name, column_name, is_text
