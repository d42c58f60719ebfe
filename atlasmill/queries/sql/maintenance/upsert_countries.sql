-- with: feed, documents, classified, normalized, typed
WITH incoming AS (
    SELECT * EXCLUDE (snapshot_id, ord) REPLACE (country_code::BIGINT AS country_code)
    FROM sound_countries
    QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY snapshot_id DESC, ord) = 1
),
differing AS (SELECT * FROM countries EXCEPT SELECT * FROM incoming)
SELECT *,
    CASE
        WHEN country_code IN (SELECT country_code FROM differing) THEN 'updated'
        WHEN country_code IN (SELECT country_code FROM countries) THEN 'unchanged'
        ELSE 'inserted'
    END AS action
FROM incoming
UNION ALL SELECT *, 'kept' FROM countries ANTI JOIN incoming USING (country_code)
