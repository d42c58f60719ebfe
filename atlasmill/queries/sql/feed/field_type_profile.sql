-- with: feed, documents, type_names
SELECT snapshot_id, field.key AS field_name, json_type, count(*) AS record_count,
    count(*) / any_value(total) AS share,
    field_name IN ('ccn3', 'name', 'flags', 'population', 'capital', 'region', 'languages', 'area',
        'currencies', 'gini') AS requested,
    snapshot_id = min(snapshot_id) OVER (PARTITION BY field_name, json_type) AS is_new
FROM (SELECT *, count(*) OVER (PARTITION BY snapshot_id) AS total FROM documents),
    json_each(doc) field JOIN type_names USING (type)
GROUP BY snapshot_id, field_name, json_type
