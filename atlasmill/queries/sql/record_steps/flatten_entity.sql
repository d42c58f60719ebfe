-- with: feed, documents, classified, normalized
SELECT * FROM raw_countries
