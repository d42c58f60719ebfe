-- with: feed, documents, classified, normalized, typed, gate
WITH timeline AS (
    SELECT snapshot_id, scheduled_at, row_number() OVER (ORDER BY scheduled_at, snapshot_id) AS run_no
    FROM snapshot_schedule JOIN gate USING (snapshot_id)
    WHERE passed
),
turns AS (
    SELECT *, row_number() OVER (ORDER BY requested_at, delete_id) AS turn,
        (SELECT arg_max(snapshot_id, run_no) FROM timeline WHERE scheduled_at <= requested_at)
            AS snapshot_id
    FROM (SELECT DISTINCT * FROM delete_requests)
),
asked AS (
    SELECT delete_id, turn, snapshot_id, table_name, key
    FROM turns, (
        VALUES ('countries', country_code::VARCHAR), ('currencies', currency_code),
            ('languages', language_code)
    ) named(table_name, key)
    WHERE key IS NOT NULL
),
held AS (
    SELECT * FROM (
        SELECT snapshot_id, 'countries' AS table_name, country_code::VARCHAR AS key
        FROM typed_countries
        UNION ALL SELECT snapshot_id, table_name, code FROM typed_dimensions
    ) JOIN timeline USING (snapshot_id)
),
removals AS (
    SELECT snapshot_id, run_no, table_name, key, min(turn) AS first_turn
    FROM asked JOIN held USING (snapshot_id, table_name, key)
    GROUP BY ALL
),
link_ends(snapshot_id, table_name, key, other_table, other_key) AS (
    SELECT snapshot_id, 'countries', country_code::VARCHAR, dimension, code FROM raw_links
    UNION ALL SELECT snapshot_id, dimension, code, 'countries', country_code::VARCHAR FROM raw_links
),
taken AS (
    SELECT e.snapshot_id, e.table_name, e.key, count(*) AS links
    FROM link_ends e
    JOIN removals own USING (snapshot_id, table_name, key)
    LEFT JOIN removals other ON other.snapshot_id = e.snapshot_id
        AND other.table_name = other_table AND other.key = other_key
    WHERE other.first_turn IS NULL OR own.first_turn < other.first_turn
        OR (own.first_turn = other.first_turn AND e.table_name = 'countries')
    GROUP BY ALL
),
comebacks AS (
    SELECT r.snapshot_id, table_name, key, arg_min(held.snapshot_id, held.run_no) AS comeback
    FROM removals r JOIN held USING (table_name, key)
    WHERE held.run_no > r.run_no
    GROUP BY ALL
)
SELECT delete_id, table_name,
    if(table_name = 'countries', TRY_CAST(key AS BIGINT), NULL) AS country_code,
    if(table_name = 'countries', NULL, key) AS code,
    snapshot_id AS live_snapshot_id,
    CASE WHEN turn = first_turn THEN 'removed' WHEN turn > first_turn THEN 'already_removed'
        ELSE 'not_found' END AS outcome,
    if(turn = first_turn, coalesce(links, 0), 0) AS link_rows,
    if(turn = first_turn, comeback, NULL) AS returned_in
FROM asked
LEFT JOIN removals USING (snapshot_id, table_name, key)
LEFT JOIN taken USING (snapshot_id, table_name, key)
LEFT JOIN comebacks USING (snapshot_id, table_name, key)
