-- with: stored, stored_star, summary
SELECT row_number() OVER (ORDER BY population DESC, place) - 1 AS row_index,
    * EXCLUDE (place, flag_url)
FROM ordered_summary
QUALIFY row_index < 15
