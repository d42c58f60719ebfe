-- with: feed, documents, classified
SELECT ord, snapshot_id, status, country_name, record FROM classified WHERE status <> 'ok'
