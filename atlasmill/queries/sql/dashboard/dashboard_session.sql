-- with: stored, stored_star, summary, listings
WITH options AS (
    SELECT 0::BIGINT AS option_no, 'all' AS value
    UNION ALL SELECT row_number() OVER (ORDER BY region), region FROM countries GROUP BY region
),
sizes AS (SELECT listing, count(*) AS size FROM listed_rows GROUP BY listing),
pages AS (
    SELECT listing, row_index // 15 AS page_no,
        list(
            struct_pack(country_name, official_country_name, capital, region, area, population,
                gini, currencies, languages)
            ORDER BY row_index
        ) AS shown
    FROM listed_rows
    GROUP BY ALL
)
SELECT request_id,
    (SELECT min(option_no) FROM options WHERE value IS NOT DISTINCT FROM region_filter) AS option_no,
    coalesce(size, 0) AS matching_rows,
    (matching_rows + 14) // 15 AS page_count,
    coalesce(shown, []) AS page
FROM listed_requests r
LEFT JOIN sizes USING (listing)
LEFT JOIN pages p ON p.listing = r.listing AND page_no = coalesce(page_index, 0)
