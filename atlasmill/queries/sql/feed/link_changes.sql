-- with: feed, documents, classified, normalized
WITH observed AS (
    SELECT country_code, snapshot_id, ord AS later, lag(ord) OVER w AS earlier,
        lag(snapshot_id) OVER w AS previous_snapshot_id
    FROM first_countries
    WHERE status = 'ok'
    WINDOW w AS (PARTITION BY country_code ORDER BY snapshot_id)
    QUALIFY earlier IS NOT NULL
)
SELECT table_name, o.country_code, code, o.snapshot_id, previous_snapshot_id,
    if(bool_or(ord = later), 'adopted', 'dropped') AS change_type
FROM (SELECT *, unnest([earlier, later]) AS ord FROM observed) o JOIN raw_links USING (ord)
GROUP BY ALL
HAVING count(*) = 1
