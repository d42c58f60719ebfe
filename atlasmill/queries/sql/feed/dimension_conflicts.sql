-- with: feed, documents, classified, normalized
SELECT dimension AS table_name, code, name, count(*) AS link_count,
    count(*) FILTER (ord = winner) AS winning_snapshots
FROM (SELECT *, min(ord) OVER (PARTITION BY dimension, snapshot_id, code) AS winner FROM raw_links)
GROUP BY dimension, code, name
QUALIFY count(*) OVER (PARTITION BY dimension, code) > 1
