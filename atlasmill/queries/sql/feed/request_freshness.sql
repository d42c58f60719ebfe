-- with: feed, documents, classified, normalized, typed, gate
WITH went_live AS (
    SELECT scheduled_at, max(snapshot_id) AS live_snapshot_id
    FROM snapshot_schedule JOIN gate USING (snapshot_id)
    WHERE passed
    GROUP BY scheduled_at
)
SELECT request_id, live_snapshot_id,
    (epoch_us(requested_at) - epoch_us(scheduled_at)) // 1000000 AS age_seconds,
    coalesce(age_seconds > 43200, true) AS stale
FROM (SELECT DISTINCT request_id, requested_at FROM browse_requests)
ASOF LEFT JOIN went_live ON requested_at >= scheduled_at
