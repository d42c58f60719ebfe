-- with: stored, stored_star, summary, listings
SELECT request_id, row_index, country_name, official_country_name, capital, region, area,
    population, gini, currencies, languages
FROM listed_requests r JOIN listed_rows l
    ON l.listing = r.listing AND row_index // 15 = coalesce(page_index, 0)
