-- with: responses, fetched_snapshot, documents, type_names
SELECT page_no, element_no, response_id, json_type,
    if(json_type(doc, '$.ccn3') = 'VARCHAR', doc ->> '$.ccn3', NULL) AS ccn3
FROM (
    SELECT *, row_number() OVER (ORDER BY page_no, element_no) AS ord, json_type(record) AS type
    FROM elements SEMI JOIN used USING (response_id)
)
JOIN type_names USING (type) LEFT JOIN documents USING (ord)
