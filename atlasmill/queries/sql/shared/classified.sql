entries AS MATERIALIZED (
    SELECT ord, snapshot_id, field.key AS field_name, e.id AS place, e.key AS code, e.value, e.type
    FROM documents, json_each(doc) field, json_each(field.value) e
    WHERE field.key IN ('currencies', 'languages', 'gini') AND field.type = 'OBJECT'
),
leaves AS (
    SELECT ord, snapshot_id, record, doc,
        json_extract(doc, '$.ccn3') AS ccn3,
        json_extract(doc, '$.name.common') AS common,
        json_extract(doc, '$.name.official') AS official,
        json_extract(doc, '$.capital[0]') AS first_capital,
        json_extract(doc, '$.region') AS raw_region,
        json_extract(doc, '$.flags.png') AS png,
        json_extract(doc, '$.area') AS raw_area,
        json_extract(doc, '$.population') AS raw_population,
        json_extract(doc, '$.gini.*')[1] AS first_gini
    FROM documents
),
parsed AS MATERIALIZED (
    SELECT ord, snapshot_id, record, doc, ccn3,
        coalesce(ccn3::VARCHAR, 'null') AS raw_key,
        CASE WHEN regexp_full_match(ccn3::VARCHAR, '"[0-9]{1,18}"|[1-9][0-9]{0,17}')
            THEN (ccn3 ->> '$')::BIGINT END AS country_code,
        if(json_type(common) = 'VARCHAR', common ->> '$', NULL) AS country_name,
        if(json_type(official) = 'VARCHAR', official ->> '$', NULL) AS official_country_name,
        if(json_type(first_capital) = 'VARCHAR', first_capital ->> '$', NULL) AS capital,
        if(json_type(raw_region) = 'VARCHAR', raw_region ->> '$', NULL) AS region,
        if(json_type(png) = 'VARCHAR', png ->> '$', NULL) AS flag_url,
        TRY_CAST(raw_area::VARCHAR AS DOUBLE) AS area,
        if(json_type(raw_population) LIKE '%INT', TRY_CAST(raw_population AS BIGINT), NULL)
            AS population,
        TRY_CAST(first_gini::VARCHAR AS DOUBLE) AS gini,
        CASE
            WHEN country_code IS NULL THEN 'invalid_key'
            WHEN json_type(doc, '$.name') <> 'OBJECT'
                OR json_type(doc, '$.flags') <> 'OBJECT'
                OR NOT regexp_matches(json_extract(doc, '$.gini')::VARCHAR,
                    '^\{|^(null|false|-?0(\.0)?|""|\[\])$')
                OR NOT regexp_matches(json_extract(doc, '$.capital')::VARCHAR,
                    '^\[|^(null|false|-?0(\.0)?|""|\{\})$')
                OR (country_name IS NULL AND json_type(common) <> 'NULL')
                OR (official_country_name IS NULL AND json_type(official) <> 'NULL')
                OR (capital IS NULL AND json_type(first_capital) <> 'NULL')
                OR (region IS NULL AND json_type(raw_region) <> 'NULL')
                OR (flag_url IS NULL AND json_type(png) <> 'NULL')
                OR (area IS NULL AND json_type(raw_area) <> 'NULL')
                OR (population IS NULL AND json_type(raw_population) <> 'NULL')
                OR (gini IS NULL AND json_type(first_gini) <> 'NULL')
                OR ord IN (
                    SELECT ord FROM entries
                    WHERE field_name = 'currencies'
                        AND (json_type(value, '$.name') NOT IN ('VARCHAR', 'NULL')
                            OR json_type(value, '$.symbol') NOT IN ('VARCHAR', 'NULL'))
                )
                THEN 'malformed'
            WHEN json_type(doc, '$.currencies') <> 'OBJECT' THEN 'bad_currencies'
            WHEN json_type(doc, '$.languages') <> 'OBJECT' THEN 'bad_languages'
            ELSE 'ok'
        END AS status_alone
    FROM leaves
),
classified AS MATERIALIZED (
    SELECT ord, records.snapshot_id, records.record, parsed.* EXCLUDE (ord, snapshot_id, record),
        min(ord) OVER (PARTITION BY records.snapshot_id, raw_key) AS first_ord,
        CASE
            WHEN raw_key IS NULL THEN 'malformed'
            WHEN ord > first_ord THEN 'duplicate'
            ELSE status_alone
        END AS status
    FROM records LEFT JOIN parsed USING (ord)
),
loaded AS (SELECT * FROM classified WHERE status IN ('ok', 'bad_languages', 'bad_currencies'))
