-- with: responses, fetched_snapshot, documents, classified, normalized, typed, gate, stored, refreshed_star, summary
SELECT * EXCLUDE (version) FROM summaries
WHERE version = 1 AND NOT EXISTS (SELECT * FROM fetch_responses ANTI JOIN used USING (page_no))
