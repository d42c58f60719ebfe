-- with: feed, documents, classified, normalized, typed
SELECT ord, snapshot_id, country_code, area, population, gini FROM typed_countries
