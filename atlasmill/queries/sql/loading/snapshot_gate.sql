-- with: feed, documents, classified, normalized, typed, gate
SELECT * FROM gate
