requests AS (
    SELECT DISTINCT * REPLACE (coalesce(sort_desc, false) AS sort_desc) FROM browse_requests
),
listings AS (
    SELECT row_number() OVER () AS listing, *
    FROM (SELECT DISTINCT region_filter, sort_column, sort_desc FROM requests ORDER BY ALL)
),
listed_requests AS (
    SELECT r.*, listing FROM requests r JOIN listings l
        ON l.region_filter IS NOT DISTINCT FROM r.region_filter
        AND l.sort_column IS NOT DISTINCT FROM r.sort_column
        AND l.sort_desc = r.sort_desc
),
sort_keys AS (
    SELECT *,
        CASE sort_column
            WHEN 'Country Name' THEN country_name
            WHEN 'Official Country Name' THEN official_country_name
            WHEN 'Capital' THEN capital
            WHEN 'Region' THEN region
            WHEN 'Currencies' THEN currencies
            WHEN 'Languages' THEN languages
        END AS text_key,
        CASE sort_column WHEN 'Area' THEN area WHEN 'Population' THEN population WHEN 'GINI' THEN gini
        END AS number_key
    FROM listings JOIN ordered_summary
        ON region_filter = 'all' OR region_filter IS NOT DISTINCT FROM region
),
listed_rows AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY listing
            ORDER BY if(sort_desc, text_key, NULL) DESC, if(sort_desc, number_key, NULL) DESC,
                text_key, number_key, place
        ) - 1 AS row_index
    FROM sort_keys
)
