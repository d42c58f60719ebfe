-- with: feed, documents, classified, normalized
SELECT snapshot_id, ord, code AS language_code, name AS language_name
FROM raw_dimensions WHERE table_name = 'languages'
