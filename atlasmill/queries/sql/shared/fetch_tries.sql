-- Each try is a snapshot: the first sees the first attempts, the second all of them.
tried AS (
    SELECT snapshot_id, page_no, max(response_id) AS response_id
    FROM decoded, (VALUES (1), (2)) tries(snapshot_id)
    WHERE page IS NOT NULL AND (snapshot_id = 2 OR attempt = 1)
    GROUP BY ALL
),
records AS (
    SELECT row_number() OVER (ORDER BY snapshot_id, page_no, element_no) AS ord, snapshot_id, record
    FROM elements JOIN tried USING (page_no, response_id)
)
