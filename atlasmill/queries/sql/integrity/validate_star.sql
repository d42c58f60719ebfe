-- with: stored, out_of_range
WITH offences(table_name, rule_name, amount) AS (
    SELECT table_name, 'primary_key', 0 FROM table_names
    UNION ALL SELECT 'countries_currencies', unnest(['fk_countries', 'fk_currencies']), 0
    UNION ALL SELECT 'countries_languages', unnest(['fk_countries', 'fk_languages']), 0
    UNION ALL SELECT 'countries',
        unnest(['chk_area_positive', 'chk_population_positive', 'chk_gini_range']), 0
    UNION ALL SELECT table_name, 'primary_key', count(*) FROM stored_rows
        GROUP BY table_name, country_code, code, has_null_key HAVING has_null_key OR count(*) > 1
    UNION ALL SELECT table_name, rule_name, 1 FROM orphans
    UNION ALL SELECT 'countries', rule_name, 1 FROM out_of_range
)
SELECT table_name, rule_name, sum(amount)::BIGINT AS violations,
    sum(sum(amount)) OVER () = 0 AS all_passed
FROM offences
GROUP BY table_name, rule_name
