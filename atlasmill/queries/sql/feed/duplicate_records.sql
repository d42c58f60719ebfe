-- with: feed, documents, classified
SELECT later.ord, later.snapshot_id, later.first_ord, earliest.status AS first_status,
    later.record = earliest.record AS same_text, later.country_name, later.status_alone
FROM classified later JOIN classified earliest ON earliest.ord = later.first_ord
WHERE later.status = 'duplicate'
