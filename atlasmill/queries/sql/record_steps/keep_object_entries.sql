-- with: feed, documents, classified
SELECT ord, snapshot_id, code AS currency_code FROM entries
WHERE field_name = 'currencies' AND type = 'OBJECT'
