-- with: newest_snapshot, documents, classified, normalized, typed, gate, stored, deletes, phased_star, summary
SELECT 'stored' AS phase, * EXCLUDE (version) FROM summaries WHERE version = 0
UNION ALL SELECT 'deleted', * EXCLUDE (version) FROM summaries WHERE version = 1
UNION ALL SELECT 'refreshed', * EXCLUDE (version) FROM summaries
WHERE version = if((SELECT passed FROM gate), 2, 1)
