-- with: feed, documents, classified, normalized, feed_calendar
WITH states AS (
    SELECT country_code, snapshot_id, next_id,
        struct_pack(country_name, official_country_name, capital, region, flag_url, area,
            population, gini) AS state,
        step - row_number() OVER (PARTITION BY country_code, state ORDER BY step) AS run
    FROM first_countries JOIN calendar USING (snapshot_id)
),
runs AS (
    SELECT country_code, state, min(snapshot_id) AS valid_from,
        arg_max_null(next_id, snapshot_id) AS valid_to
    FROM states
    GROUP BY country_code, state, run
)
SELECT country_code,
    (row_number() OVER (PARTITION BY country_code ORDER BY valid_from))::INTEGER AS version_no,
    valid_from, valid_to, state.*
FROM runs
