-- with: stored
SELECT table_name, country_code, code, if(has_null_key, 'null_key', 'repeated_key') AS problem,
    count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM stored_rows
GROUP BY table_name, country_code, code, has_null_key
HAVING has_null_key OR count(*) > 1
