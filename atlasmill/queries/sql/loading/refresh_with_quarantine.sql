-- with: feed, documents, classified, normalized, typed, gate, stored
WITH kept_countries AS (
    SELECT snapshot_id, min(ord) AS ord FROM sound_countries GROUP BY snapshot_id, country_code
),
kept_dimensions AS (
    SELECT DISTINCT snapshot_id, table_name AS dimension, code FROM typed_dimensions
    WHERE misfits = []
),
kept(snapshot_id, table_name, amount) AS (
    SELECT snapshot_id, 'countries', count(*) FROM kept_countries GROUP BY snapshot_id
    UNION ALL SELECT snapshot_id, dimension, count(*) FROM kept_dimensions GROUP BY ALL
    UNION ALL SELECT snapshot_id, table_name, count(*) FROM raw_links
        SEMI JOIN kept_countries USING (ord)
        SEMI JOIN kept_dimensions USING (snapshot_id, dimension, code)
        GROUP BY ALL
)
SELECT snapshot_id, table_name, coalesce(amount, 0) AS kept_rows,
    coalesce(row_count, 0) - kept_rows AS rejected_rows
FROM (SELECT DISTINCT snapshot_id FROM records) CROSS JOIN table_names
LEFT JOIN table_sizes USING (snapshot_id, table_name)
LEFT JOIN kept USING (snapshot_id, table_name)
