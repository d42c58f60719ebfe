-- with: feed, documents, classified
WITH newest AS (
    SELECT country_code, TRY_CAST(code AS INTEGER) AS gini_year,
        first(TRY_CAST(value AS DOUBLE) ORDER BY snapshot_id DESC, ord) AS gini
    FROM loaded JOIN entries USING (snapshot_id, ord)
    WHERE field_name = 'gini' AND regexp_full_match(code, '[0-9]{4}')
        AND TRY_CAST(value::VARCHAR AS DOUBLE) BETWEEN 0 AND 100
    GROUP BY ALL
)
SELECT *, lag(gini_year) OVER w AS previous_year, gini - lag(gini) OVER w AS gini_change,
    lead(gini_year) OVER w IS NULL AS is_latest
FROM newest
WINDOW w AS (PARTITION BY country_code ORDER BY gini_year)
