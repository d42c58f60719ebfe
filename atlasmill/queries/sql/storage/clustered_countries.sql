SELECT region, count(*) AS row_count, min(population) AS min_population,
    max(population) AS max_population, sum(area)::DECIMAL(22, 2) AS total_area
FROM countries
GROUP BY region
