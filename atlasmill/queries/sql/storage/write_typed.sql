-- with: feed, documents, classified, normalized, typed
SELECT 'countries' AS table_name, * EXCLUDE (misfits) FROM typed_countries WHERE misfits = []
UNION ALL BY NAME
SELECT table_name, snapshot_id, ord, code, name, symbol AS currency_symbol
FROM typed_dimensions WHERE misfits = []
UNION ALL BY NAME
SELECT 'countries' AS table_name, snapshot_id, ord, 'wrong_type' AS reason
FROM typed_countries WHERE misfits <> []
UNION ALL BY NAME
SELECT table_name, snapshot_id, ord, 'wrong_type' AS reason FROM typed_dimensions WHERE misfits <> []
