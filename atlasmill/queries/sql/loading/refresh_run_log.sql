-- with: feed, documents, classified, normalized, typed, gate
WITH runs AS (
    SELECT snapshot_id,
        CASE WHEN passed THEN 'published' WHEN NOT passed THEN 'blocked' ELSE 'no_data' END AS outcome,
        max(if(passed, snapshot_id, NULL)) OVER (ORDER BY snapshot_id) AS live_snapshot_id
    FROM snapshot_schedule LEFT JOIN gate USING (snapshot_id)
),
sizes AS (
    SELECT snapshot_id AS live_snapshot_id,
        max(if(table_name = 'countries', row_count, 0)) AS live_countries,
        max(if(table_name = 'currencies', row_count, 0)) AS live_currencies,
        max(if(table_name = 'languages', row_count, 0)) AS live_languages,
        max(if(table_name = 'countries_currencies', row_count, 0)) AS live_currency_links,
        max(if(table_name = 'countries_languages', row_count, 0)) AS live_language_links
    FROM table_sizes
    GROUP BY snapshot_id
)
SELECT * FROM runs LEFT JOIN sizes USING (live_snapshot_id)
