-- with: feed, documents, classified
SELECT ord, snapshot_id, capital FROM parsed
