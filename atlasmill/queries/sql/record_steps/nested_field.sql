-- with: feed, documents, classified
SELECT ord, snapshot_id, country_name, official_country_name, flag_url FROM parsed
