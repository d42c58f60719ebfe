-- with: stored, stored_star, summary
WITH objects(object_name, amount) AS (
    SELECT table_name, count(content) FROM table_names LEFT JOIN stored_rows USING (table_name)
    GROUP BY ALL
    UNION ALL SELECT 'countries_summary', count(*) FROM summary
    UNION ALL SELECT 'snapshot_schedule', count(*) FROM snapshot_schedule
)
SELECT phase, object_name, phase = 'before' OR object_name = 'snapshot_schedule' AS present,
    if(present, amount, NULL) AS row_count
FROM (VALUES ('before'), ('dropped'), ('dropped_again')) phases(phase), objects
