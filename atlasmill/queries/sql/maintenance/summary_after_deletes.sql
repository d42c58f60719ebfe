-- with: stored, deletes, reduced_star, summary
WITH reduced AS (SELECT * EXCLUDE (version) FROM summaries WHERE version = 1)
SELECT 'removed' AS change_type, * FROM (SELECT * FROM summary EXCEPT ALL SELECT * FROM reduced)
UNION ALL
SELECT 'added', * FROM (SELECT * FROM reduced EXCEPT ALL SELECT * FROM summary)
