-- with: stored, stored_star, summary
SELECT row_number() OVER (ORDER BY population DESC, place) - 1 AS row_index,
    row_index // 15 AS page_index,
    row_number() OVER (PARTITION BY region ORDER BY population DESC, place) - 1 AS region_row_index,
    region_row_index // 15 AS region_page_index,
    * EXCLUDE (place)
FROM ordered_summary
