-- with: feed, documents, classified, normalized
SELECT country_code, * EXCLUDE (country_code), min(snapshot_id) OVER w AS first_snapshot_id,
    count(DISTINCT snapshot_id) OVER w AS snapshot_count
FROM raw_countries
WINDOW w AS (PARTITION BY country_code)
QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY snapshot_id DESC, ord) = 1
