-- with: feed, documents, classified, normalized
SELECT snapshot_id, ord, country_code, code AS currency_code FROM raw_links
WHERE dimension = 'currencies'
