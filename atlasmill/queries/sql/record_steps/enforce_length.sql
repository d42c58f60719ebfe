-- with: feed, documents, classified, normalized, typed
SELECT ord, snapshot_id,
    if('country_name' IN misfits, NULL, country_name) AS country_name,
    if('capital' IN misfits, NULL, capital) AS capital,
    if('region' IN misfits, NULL, region) AS region
FROM typed_countries
