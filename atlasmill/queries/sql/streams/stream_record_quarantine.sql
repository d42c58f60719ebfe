-- with: feed, documents, classified
SELECT snapshot_id, status, count(*) AS record_count, min(ord) AS first_ord,
    count(*) / sum(count(*)) OVER (PARTITION BY snapshot_id) AS share
FROM classified
GROUP BY snapshot_id, status
