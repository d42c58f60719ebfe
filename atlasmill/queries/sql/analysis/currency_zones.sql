WITH RECURSIVE links AS (
    SELECT DISTINCT * FROM countries_currencies
    SEMI JOIN countries USING (country_code) SEMI JOIN currencies USING (currency_code)
),
steps AS (
    SELECT DISTINCT a.currency_code, b.currency_code AS neighbour
    FROM links a JOIN links b USING (country_code)
),
reaches(origin, currency_code) AS (
    SELECT currency_code, currency_code FROM links
    UNION SELECT origin, neighbour FROM reaches JOIN steps USING (currency_code)
),
placed AS (
    SELECT * FROM links
    JOIN (SELECT currency_code, min(origin) AS zone FROM reaches GROUP BY ALL) USING (currency_code)
),
zones AS (
    SELECT zone, min(country_code) AS least, count(DISTINCT country_code) AS size,
        count(DISTINCT currency_code) AS codes
    FROM placed
    GROUP BY zone
)
SELECT DISTINCT country_code, coalesce(least, country_code) AS zone_id,
    coalesce(size, 1) AS zone_size, coalesce(codes, 0) AS zone_currencies
FROM countries LEFT JOIN placed USING (country_code) LEFT JOIN zones USING (zone)
WHERE country_code IS NOT NULL
