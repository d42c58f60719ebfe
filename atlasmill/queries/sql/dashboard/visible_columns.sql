-- with: stored, stored_star, summary
SELECT * EXCLUDE (flag_url) FROM summary
