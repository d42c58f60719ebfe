WITH runs AS (
    SELECT snapshot_id, lead(scheduled_at) OVER w AS next_run_at,
        (epoch_us(scheduled_at) - epoch_us(lag(scheduled_at) OVER w)) // 43200000000 AS periods
    FROM snapshot_schedule
    WINDOW w AS (ORDER BY snapshot_id)
)
SELECT snapshot_id, greatest(periods - 1, 0) AS missed_runs, count(DISTINCT ord) AS record_count,
    count(ord) - record_count AS redelivered_rows,
    count(DISTINCT ord) FILTER (landed_at >= next_run_at) AS late_records,
    max(landed_at) AS last_landed_at
FROM runs LEFT JOIN country_feed USING (snapshot_id)
GROUP BY snapshot_id, periods
