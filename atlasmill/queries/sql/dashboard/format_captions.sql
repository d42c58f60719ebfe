-- with: stored, stored_star, summary
SELECT 'Flag of ' || coalesce(country_name, 'None') || '.' AS title,
    'Capital: ' || capital || ' | Region: ' || coalesce(region, 'None') AS caption,
    flag_url
FROM summary
