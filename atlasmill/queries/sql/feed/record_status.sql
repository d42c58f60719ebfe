-- with: feed, documents, classified
SELECT ord, snapshot_id, status FROM classified
