-- with: feed, documents, classified
WITH lists AS (
    SELECT ord,
        list({code: code, name: value ->> '$.name', symbol: value ->> '$.symbol'} ORDER BY place)
            FILTER (field_name = 'currencies' AND type = 'OBJECT') AS currencies,
        list({code: code, name: value ->> '$'} ORDER BY place)
            FILTER (field_name = 'languages' AND type = 'VARCHAR') AS languages,
        list({year: code, value: TRY_CAST(value AS DOUBLE)} ORDER BY place)
            FILTER (field_name = 'gini' AND type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS years
    FROM entries
    GROUP BY ord
)
SELECT ord, snapshot_id, ccn3 ->> '$' AS ccn3,
    {common: country_name, official: official_country_name} AS name, {png: flag_url} AS flags,
    region, area, population,
    [c ->> '$' FOR c IN json_extract(doc, '$.capital[*]') IF json_type(c) = 'VARCHAR'] AS capital,
    coalesce(lists.currencies, []) AS currencies, coalesce(lists.languages, []) AS languages,
    coalesce(years, []) AS gini
FROM loaded LEFT JOIN lists USING (ord)
WHERE status = 'ok'
