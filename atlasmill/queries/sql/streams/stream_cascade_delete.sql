-- with: stored, deletes
SELECT table_name, country_code, code, count(*) AS request_count,
    first(delete_id ORDER BY requested_at, delete_id) AS first_delete_id,
    (SELECT count(*) FROM countries c WHERE c.country_code = k.country_code)
        + (SELECT count(*) FROM stored_dimensions d
            WHERE d.table_name = k.table_name AND d.code = k.code) AS parent_rows,
    (SELECT count(*) FROM stored_links l WHERE l.country_code = k.country_code)
        + (SELECT count(*) FROM stored_links l
            WHERE l.dimension = k.table_name AND l.code = k.code) AS link_rows
FROM named_keys k
GROUP BY table_name, country_code, code
