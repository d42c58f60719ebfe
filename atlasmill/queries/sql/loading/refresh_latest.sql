-- with: newest_snapshot, documents, classified, normalized, typed, gate, stored, refreshed_star, summary
SELECT * EXCLUDE (version) FROM summaries WHERE version = 1
