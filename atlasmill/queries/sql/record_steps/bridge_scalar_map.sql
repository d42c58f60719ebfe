-- with: feed, documents, classified, normalized
SELECT snapshot_id, ord, country_code, code AS language_code FROM raw_links
WHERE dimension = 'languages'
