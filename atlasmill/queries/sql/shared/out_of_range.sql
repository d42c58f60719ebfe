out_of_range AS (
    SELECT *, 'chk_area_positive' AS rule_name, area::DECIMAL(21, 2) AS bad_value
    FROM countries WHERE area <= 0
    UNION ALL SELECT *, 'chk_population_positive', population FROM countries WHERE population < 0
    UNION ALL SELECT *, 'chk_gini_range', gini FROM countries WHERE gini NOT BETWEEN 0 AND 100
)
