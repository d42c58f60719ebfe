-- with: stored, stored_star, summary, listings
SELECT request_id,
    CASE
        WHEN row_index IS NOT NULL THEN 'shown'
        WHEN len(selected_rows) > 0 THEN 'bad_index'
        ELSE 'no_selection'
    END AS state,
    CASE state
        WHEN 'shown' THEN 'Flag of ' || coalesce(country_name, 'None') || '.'
        WHEN 'bad_index' THEN 'Error loading country data.'
        ELSE 'Select a country to see its flag.'
    END AS title,
    'Capital: ' || capital || ' | Region: ' || coalesce(region, 'None') AS caption,
    flag_url
FROM listed_requests r LEFT JOIN listed_rows l
    ON l.listing = r.listing AND row_index = selected_rows[1]
