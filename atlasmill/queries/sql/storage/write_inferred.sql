-- with: feed, documents, classified, normalized
SELECT table_name, snapshot_id, ord, country_code, code FROM raw_links
