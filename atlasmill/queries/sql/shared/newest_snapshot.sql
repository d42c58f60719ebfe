records AS (
    SELECT DISTINCT ord, snapshot_id, record
    FROM country_feed
    WHERE snapshot_id = (SELECT max(snapshot_id) FROM country_feed)
)
