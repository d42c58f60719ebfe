records AS (
    SELECT row_number() OVER (ORDER BY page_no, element_no) AS ord, 0 AS snapshot_id, record
    FROM elements SEMI JOIN used USING (response_id)
)
