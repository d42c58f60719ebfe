-- with: feed, documents, classified, type_names
SELECT ord, field_name, code, snapshot_id, country_code,
    if(status = 'bad_currencies', 'after_bad_currencies', 'wrong_type') AS reason, json_type
FROM loaded JOIN entries USING (snapshot_id, ord) JOIN type_names USING (type)
WHERE (field_name = 'currencies' AND type <> 'OBJECT')
    OR (field_name = 'languages' AND (type <> 'VARCHAR' OR status = 'bad_currencies'))
