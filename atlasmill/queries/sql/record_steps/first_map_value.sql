-- with: feed, documents, classified
SELECT ord, snapshot_id, gini FROM parsed
