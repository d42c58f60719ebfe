-- with: stored, stored_star, summary
SELECT * FROM summary WHERE region IS NULL
