SELECT topic, floor(arrived_ms / 3600000)::BIGINT * 3600000 AS hour_ms,
       count(*) AS record_count,
       count(reason) AS rejected,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
       max(batch_size) AS largest_batch,
       max(CASE WHEN reason IS NULL THEN arrived_ms - fields[1]::BIGINT END) AS max_delay_ms
FROM (SELECT *, count(*) OVER (PARTITION BY topic, batch_ms) AS batch_size FROM records)
GROUP BY ALL
