-- with: newest_snapshot, documents, classified, normalized
WITH codes AS (
    SELECT ord, list(code ORDER BY code) FILTER (dimension = 'currencies') AS of_currencies,
        list(code ORDER BY code) FILTER (dimension = 'languages') AS of_languages
    FROM raw_links
    GROUP BY ord
)
SELECT ord, c.* EXCLUDE (ord), coalesce(of_currencies, []) AS currency_codes,
    coalesce(of_languages, []) AS language_codes
FROM raw_countries c LEFT JOIN codes USING (ord)
