-- with: feed, documents, classified
SELECT ord, snapshot_id, status FROM classified WHERE raw_key IS NOT NULL AND ord = first_ord
