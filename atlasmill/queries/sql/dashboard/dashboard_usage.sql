WITH requests AS (
    SELECT DISTINCT *,
        coalesce(sort_column IN ('Country Name', 'Official Country Name', 'Capital', 'Region',
            'Area', 'Population', 'GINI', 'Currencies', 'Languages'), false) AS is_sorted
    FROM browse_requests
)
SELECT region_filter,
    if(is_sorted, replace(lower(sort_column), ' ', '_'), 'country_name') AS sort_by,
    is_sorted AND sort_desc IS TRUE AS descending,
    count(*) AS request_count,
    count(*) FILTER (coalesce(page_index, 0) = 0) AS first_page_count,
    max(coalesce(page_index, 0)) AS deepest_page
FROM requests
GROUP BY ALL
