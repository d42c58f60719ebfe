-- with: stored, stored_star, summary
SELECT if(place IS NULL, 'bad_index', 'shown') AS state,
    if(place IS NULL, 'Error loading country data.',
        'Flag of ' || coalesce(country_name, 'None') || '.') AS title,
    'Capital: ' || capital || ' | Region: ' || coalesce(region, 'None') AS caption,
    flag_url
FROM (SELECT 1)
LEFT JOIN (SELECT * FROM ordered_summary ORDER BY population DESC, place LIMIT 1) ON true
