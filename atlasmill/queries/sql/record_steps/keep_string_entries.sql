-- with: feed, documents, classified
SELECT ord, snapshot_id, code AS language_code FROM entries
WHERE field_name = 'languages' AND type = 'VARCHAR'
