WITH positions AS (
    SELECT g.consumer_group, p.topic, p.partition_id, h.check_ms,
           last(c.next_offset ORDER BY c.committed_at, c.next_offset) AS start_offset
    FROM (SELECT DISTINCT consumer_group FROM offset_commits) g
    CROSS JOIN (SELECT DISTINCT topic, partition_id FROM records) p
    CROSS JOIN (
        SELECT DISTINCT floor(arrived_ms / 3600000 + 1)::BIGINT * 3600000 AS check_ms FROM records
    ) h
    LEFT JOIN offset_commits c
        ON c.consumer_group = g.consumer_group AND c.topic = p.topic
        AND c.partition_id = p.partition_id AND epoch_us(c.committed_at) < h.check_ms * 1000
    GROUP BY ALL
)
SELECT p.*, count(r.record_offset) AS unread_records, min(p.check_ms) - min(r.arrived_ms) AS lag_ms
FROM positions p LEFT JOIN records r
    ON r.topic = p.topic AND r.partition_id = p.partition_id AND r.arrived_ms < p.check_ms
    AND coalesce(r.record_offset >= p.start_offset, true)
GROUP BY ALL
