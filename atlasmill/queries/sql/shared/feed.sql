records AS (SELECT DISTINCT ord, snapshot_id, record FROM country_feed)
