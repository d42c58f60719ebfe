-- with: feed, documents, classified
SELECT ord, snapshot_id, country_code, country_name, official_country_name, capital, region,
    flag_url, area, population, gini
FROM parsed
