faults(snapshot_id, kind, amount) AS (
    SELECT snapshot_id, 'none', 0 FROM records
    UNION ALL SELECT snapshot_id, 'row', 1 FROM typed_countries
    UNION ALL SELECT snapshot_id, 'type', len(misfits) FROM typed_countries
    UNION ALL SELECT snapshot_id, 'type', len(misfits) FROM typed_dimensions
    UNION ALL SELECT snapshot_id, 'key', count(*) FROM typed_countries
        GROUP BY snapshot_id, country_code HAVING count(*) > 1
    UNION ALL SELECT snapshot_id, 'key', count(*) FROM typed_dimensions
        GROUP BY snapshot_id, table_name, code HAVING count(*) > 1
    UNION ALL SELECT snapshot_id, 'key', count(*) FROM raw_links
        GROUP BY snapshot_id, table_name, country_code, code HAVING count(*) > 1
    UNION ALL SELECT l.snapshot_id, 'link', 1 FROM raw_links l
        ANTI JOIN typed_dimensions d
            ON (d.snapshot_id, d.table_name, d.code) = (l.snapshot_id, l.dimension, l.code)
    UNION ALL SELECT snapshot_id, 'range', 1 FROM typed_countries WHERE area <= 0
    UNION ALL SELECT snapshot_id, 'range', 1 FROM typed_countries WHERE population < 0
    UNION ALL SELECT snapshot_id, 'range', 1 FROM typed_countries WHERE gini < 0
),
gate AS (
    SELECT snapshot_id,
        sum(if(kind = 'row', amount, 0))::BIGINT AS country_rows,
        sum(if(kind = 'type', amount, 0))::BIGINT AS type_errors,
        if(type_errors = 0, sum(if(kind = 'key', amount, 0)), NULL)::BIGINT AS key_errors,
        if(type_errors = 0, sum(if(kind = 'link', amount, 0)), NULL)::BIGINT AS link_errors,
        if(type_errors = 0, sum(if(kind = 'range', amount, 0)), NULL)::BIGINT AS range_errors,
        country_rows > 0 AND sum(amount) = country_rows AS passed
    FROM faults
    GROUP BY snapshot_id
),
table_sizes(snapshot_id, table_name, row_count) AS (
    SELECT snapshot_id, 'countries', count(*) FROM raw_countries GROUP BY snapshot_id
    UNION ALL SELECT snapshot_id, table_name, count(*) FROM raw_dimensions GROUP BY ALL
    UNION ALL SELECT snapshot_id, table_name, count(*) FROM raw_links GROUP BY ALL
)
