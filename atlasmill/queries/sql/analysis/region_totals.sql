SELECT grouping(region) = 1 AS is_total, region, count(*) AS country_count,
    (sum(population) FILTER (is_sized))::BIGINT AS total_population,
    (sum(area) FILTER (is_sized))::DECIMAL(22, 2) AS total_area,
    total_population::DOUBLE / total_area::DOUBLE AS density,
    (sum(gini * population::DECIMAL(30, 0)) FILTER (is_rated))::DOUBLE
        / (sum(population) FILTER (is_rated))::DOUBLE AS weighted_gini
FROM (
    SELECT DISTINCT * EXCLUDE (country_code), population >= 0 AND area > 0 AS is_sized,
        gini BETWEEN 0 AND 100 AND population > 0 AS is_rated
    FROM countries
)
GROUP BY ROLLUP (region)
