-- with: feed, documents, classified
WITH RECURSIVE traits(country_code, kind, trait) AS (
    SELECT country_code, 'name', official_country_name FROM loaded WHERE official_country_name <> ''
    UNION SELECT country_code, 'flag', flag_url FROM loaded WHERE flag_url <> ''
),
stars AS (
    SELECT country_code, min(country_code) OVER (PARTITION BY kind, trait) AS centre FROM traits
),
steps(country_code, neighbour) AS (FROM stars UNION SELECT centre, country_code FROM stars),
reaches(origin, country_code) AS (
    SELECT country_code, country_code FROM loaded
    WHERE country_code NOT IN (SELECT country_code FROM steps WHERE neighbour < country_code)
    UNION SELECT origin, neighbour FROM reaches JOIN steps USING (country_code)
),
members AS (SELECT country_code, min(origin) AS identity_id FROM reaches GROUP BY ALL),
identities AS (
    SELECT identity_id, count(DISTINCT country_code) AS code_count,
        first(country_code ORDER BY snapshot_id DESC, ord) AS current_code
    FROM members JOIN loaded USING (country_code)
    GROUP BY identity_id
)
SELECT * FROM members JOIN identities USING (identity_id)
