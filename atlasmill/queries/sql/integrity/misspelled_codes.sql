-- with: stored
SELECT l.table_name, l.code, min(d.code) AS known_code, min(l.row_count) AS row_count
FROM (SELECT table_name, dimension, code, count(*) AS row_count FROM stored_links GROUP BY ALL) l
JOIN stored_dimensions d
    ON d.table_name = dimension AND lower(trim(d.code, ' ')) = lower(trim(l.code, ' '))
GROUP BY l.table_name, l.code
HAVING count(DISTINCT d.code) = 1 AND min(d.code) <> l.code
