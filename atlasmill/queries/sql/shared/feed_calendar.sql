calendar AS (
    SELECT snapshot_id, row_number() OVER w AS step, lead(snapshot_id) OVER w AS next_id
    FROM (SELECT DISTINCT snapshot_id FROM country_feed)
    WINDOW w AS (ORDER BY snapshot_id)
)
