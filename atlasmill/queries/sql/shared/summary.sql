summaries AS (
    SELECT version, country_name, official_country_name, coalesce(c.capital, 'N/A') AS capital,
        region, area, population, gini, flag_url,
        coalesce(string_agg(DISTINCT name, ', ' ORDER BY name)
            FILTER (dimension = 'currencies'), 'N/A') AS currencies,
        coalesce(string_agg(DISTINCT name, ', ' ORDER BY name)
            FILTER (dimension = 'languages'), 'N/A') AS languages
    FROM star_countries c LEFT JOIN star_names USING (version, country_code)
    GROUP BY version, country_name, official_country_name, c.capital, region, area, population,
        gini, flag_url
),
summary AS (SELECT * EXCLUDE (version) FROM summaries WHERE version = 0),
ordered_summary AS (
    SELECT *,
        row_number() OVER (
            ORDER BY country_name, official_country_name, capital, region, area, population, gini,
                flag_url, currencies, languages
        ) - 1 AS place
    FROM summary
)
