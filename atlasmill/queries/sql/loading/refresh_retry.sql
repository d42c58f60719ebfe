-- with: responses, fetch_tries, documents, classified, normalized, typed, gate, stored
WITH outcomes AS (
    SELECT snapshot_id,
        CASE
            WHEN (SELECT count(*) FROM tried WHERE tried.snapshot_id = tries.snapshot_id)
                < (SELECT count(DISTINCT page_no) FROM fetch_responses) THEN 'fetch_failed'
            WHEN passed THEN 'published'
            ELSE 'blocked'
        END AS outcome
    FROM (VALUES (1), (2)) tries(snapshot_id) LEFT JOIN gate USING (snapshot_id)
)
SELECT snapshot_id AS try_no, table_name, outcome,
    coalesce(if(outcome = 'published', row_count, stored_count), 0) AS live_rows
FROM outcomes CROSS JOIN table_names
LEFT JOIN table_sizes USING (snapshot_id, table_name)
LEFT JOIN (SELECT table_name, count(*) AS stored_count FROM stored_rows GROUP BY ALL)
    USING (table_name)
WHERE snapshot_id = 1 OR (SELECT outcome FROM outcomes WHERE snapshot_id = 1) <> 'published'
