-- with: stored, stored_star, summary
SELECT place AS row_index, * EXCLUDE (place) FROM ordered_summary WHERE place // 15 = 1
