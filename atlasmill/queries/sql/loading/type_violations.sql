-- with: feed, documents, classified, normalized, typed
SELECT 'countries' AS table_name, ord, NULL AS code, misfit AS column_name, snapshot_id,
    if(misfit IN ('country_code', 'area', 'gini'), 'overflow', 'too_long') AS problem
FROM typed_countries, unnest(misfits) m(misfit)
UNION ALL
SELECT table_name, ord, uncut_code,
    if(table_name = 'currencies', 'currency_', 'language_') || misfit, snapshot_id, 'too_long'
FROM typed_dimensions, unnest(misfits) m(misfit)
