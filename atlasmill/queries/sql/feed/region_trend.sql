-- with: feed, documents, classified, normalized
SELECT *, lag(snapshot_id) OVER w AS previous_snapshot_id,
    country_count - lag(country_count) OVER w AS country_change,
    population - lag(population) OVER w AS population_change
FROM (
    SELECT snapshot_id, region, count(*) AS country_count,
        sum(greatest(population, 0))::BIGINT AS population
    FROM first_countries
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY region ORDER BY snapshot_id)
