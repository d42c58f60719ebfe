raw_countries AS (
    SELECT snapshot_id, ord, country_code, country_name, official_country_name, capital, region,
        flag_url, area, population, gini
    FROM loaded
),
raw_links AS MATERIALIZED (
    SELECT field_name AS dimension, 'countries_' || field_name AS table_name,
        snapshot_id, ord, country_code, code,
        if(field_name = 'currencies', value ->> '$.name', value ->> '$') AS name,
        value ->> '$.symbol' AS symbol
    FROM loaded JOIN entries USING (snapshot_id, ord)
    WHERE (field_name = 'currencies' AND type = 'OBJECT')
        OR (field_name = 'languages' AND type = 'VARCHAR' AND status = 'ok')
),
raw_dimensions AS (
    SELECT dimension AS table_name, snapshot_id, ord, code, name, symbol
    FROM raw_links
    QUALIFY ord = min(ord) OVER (PARTITION BY dimension, snapshot_id, code)
),
first_countries AS (
    SELECT * FROM loaded QUALIFY ord = min(ord) OVER (PARTITION BY snapshot_id, country_code)
)
