-- with: stored, stored_star, summary
SELECT 0::BIGINT AS option_no, 'All Regions' AS label, 'all' AS value
UNION ALL
SELECT row_number() OVER (ORDER BY region), region, region FROM summary GROUP BY region
