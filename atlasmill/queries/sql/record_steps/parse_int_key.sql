-- with: feed, documents, classified, type_names
SELECT ord, snapshot_id, json_type AS key_type, country_code
FROM parsed LEFT JOIN type_names ON type = json_type(ccn3)
