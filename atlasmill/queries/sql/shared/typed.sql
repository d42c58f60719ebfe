typed_countries AS (
    SELECT snapshot_id, ord, TRY_CAST(r.country_code AS INTEGER) AS country_code,
        left(r.country_name, 100) AS country_name, official_country_name,
        left(r.capital, 100) AS capital, left(r.region, 50) AS region, flag_url,
        if(abs(r.area) < 9999999999.995, r.area, NULL)::VARCHAR::DECIMAL(12, 2) AS area,
        population,
        if(abs(r.gini) < 99.995, r.gini, NULL)::VARCHAR::DECIMAL(4, 2) AS gini,
        [
            if(r.country_code > 2147483647, 'country_code', NULL),
            if(length(rtrim(r.country_name, ' ')) > 100, 'country_name', NULL),
            if(length(rtrim(r.capital, ' ')) > 100, 'capital', NULL),
            if(length(rtrim(r.region, ' ')) > 50, 'region', NULL),
            if(abs(r.area) >= 9999999999.995, 'area', NULL),
            if(abs(r.gini) >= 99.995, 'gini', NULL)
        ].list_distinct() AS misfits
    FROM raw_countries r
),
typed_dimensions AS (
    SELECT table_name, snapshot_id, ord, r.code AS uncut_code, left(r.code, 3) AS code,
        left(r.name, 50) AS name, left(r.symbol, 15) AS symbol,
        [
            if(length(rtrim(r.code, ' ')) > 3, 'code', NULL),
            if(length(rtrim(r.name, ' ')) > 50, 'name', NULL),
            if(length(rtrim(r.symbol, ' ')) > 15, 'symbol', NULL)
        ].list_distinct() AS misfits
    FROM raw_dimensions r
),
sound_countries AS (
    SELECT * EXCLUDE (misfits) FROM typed_countries
    WHERE misfits = [] AND (area <= 0 OR population < 0 OR gini < 0) IS NOT TRUE
)
