-- with: responses
WITH starts AS (
    SELECT response_id,
        (sum(json_array_length(page)) OVER (ORDER BY page_no) - json_array_length(page))::BIGINT
            AS first_position
    FROM used
)
SELECT response_id, page_no,
    CASE
        WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
        WHEN page IS NULL THEN 'unreadable'
        WHEN first_position IS NULL THEN 'superseded'
        ELSE 'used'
    END AS state,
    json_array_length(page)::BIGINT AS record_count, first_position
FROM decoded LEFT JOIN starts USING (response_id)
