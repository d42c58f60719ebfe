SELECT to_timestamp(floor(epoch(landed_at) / 3600) * 3600) AS hour_start, snapshot_id,
    count(*) AS record_count, coalesce(sum(strlen(record)), 0)::BIGINT AS record_bytes,
    count(*) FILTER (epoch_us(landed_at) - epoch_us(scheduled_at) >= 43200000000) AS overdue_count
FROM (SELECT DISTINCT * FROM country_feed) LEFT JOIN snapshot_schedule USING (snapshot_id)
GROUP BY ALL
