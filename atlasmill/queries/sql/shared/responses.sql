decoded AS (
    SELECT *,
        CASE WHEN http_status < 400 AND json_valid(body) THEN
            CASE WHEN json_type(body) = 'ARRAY' THEN body::JSON END
        END AS page
    FROM fetch_responses
),
used AS (
    SELECT * FROM decoded WHERE page IS NOT NULL
    QUALIFY response_id = max(response_id) OVER (PARTITION BY page_no)
),
elements AS (
    SELECT page_no, response_id, attempt, e.key::INTEGER AS element_no, e.value::VARCHAR AS record
    FROM decoded, json_each(page) e
)
