named_keys(table_name, country_code, code, delete_id, requested_at) AS (
    SELECT 'countries', country_code, NULL, delete_id, requested_at
    FROM delete_requests SEMI JOIN countries USING (country_code)
    UNION SELECT 'currencies', NULL, currency_code, delete_id, requested_at
    FROM delete_requests SEMI JOIN currencies USING (currency_code)
    UNION SELECT 'languages', NULL, language_code, delete_id, requested_at
    FROM delete_requests SEMI JOIN languages USING (language_code)
),
left_countries AS (SELECT * FROM countries ANTI JOIN named_keys USING (country_code)),
left_dimensions AS (SELECT * FROM stored_dimensions ANTI JOIN named_keys USING (table_name, code)),
left_links AS (
    SELECT * FROM stored_links l
    ANTI JOIN named_keys c ON c.country_code = l.country_code
    ANTI JOIN named_keys d ON d.table_name = l.dimension AND d.code = l.code
)
