SELECT region, row_number() OVER (ORDER BY region) - 1 AS position FROM countries GROUP BY region
