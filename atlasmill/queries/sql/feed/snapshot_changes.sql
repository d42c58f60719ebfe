-- with: feed, documents, classified, normalized, feed_calendar
WITH before AS (
    SELECT * REPLACE (next_id AS snapshot_id) FROM first_countries JOIN calendar USING (snapshot_id)
    WHERE next_id IS NOT NULL
)
SELECT snapshot_id, country_code,
    CASE WHEN b.ord IS NULL THEN 'added' WHEN a.ord IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    [
        c FOR c IN [
            if(a.country_name IS DISTINCT FROM b.country_name, 'country_name', NULL),
            if(a.official_country_name IS DISTINCT FROM b.official_country_name,
                'official_country_name', NULL),
            if(a.capital IS DISTINCT FROM b.capital, 'capital', NULL),
            if(a.region IS DISTINCT FROM b.region, 'region', NULL),
            if(a.flag_url IS DISTINCT FROM b.flag_url, 'flag_url', NULL),
            if(a.area IS DISTINCT FROM b.area, 'area', NULL),
            if(a.population IS DISTINCT FROM b.population, 'population', NULL),
            if(a.gini IS DISTINCT FROM b.gini, 'gini', NULL)
        ] IF c IS NOT NULL AND a.ord IS NOT NULL AND b.ord IS NOT NULL
    ] AS changed_columns
FROM first_countries a FULL JOIN before b USING (snapshot_id, country_code)
WHERE change_type <> 'changed' OR changed_columns <> []
