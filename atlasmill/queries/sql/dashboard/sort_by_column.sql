-- with: stored, stored_star, summary
SELECT row_number() OVER (ORDER BY area DESC, place) - 1 AS row_index, * EXCLUDE (place)
FROM ordered_summary
