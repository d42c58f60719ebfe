-- with: feed, documents, classified
SELECT ord, snapshot_id, raw_key, country_code FROM parsed WHERE country_code IS NOT NULL
