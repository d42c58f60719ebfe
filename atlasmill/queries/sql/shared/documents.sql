objects AS MATERIALIZED (
    SELECT ord, snapshot_id, record, record::JSON AS doc
    FROM records
    WHERE CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' END
),
documents AS MATERIALIZED (
    SELECT * FROM objects
    WHERE ord NOT IN (
        SELECT ord FROM objects, json_tree(doc) node
        GROUP BY ord, node.parent, node.key HAVING count(*) > 1
    )
)
