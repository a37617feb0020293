SELECT topic, partition_id,
       lag(record_offset) OVER (PARTITION BY topic, partition_id ORDER BY record_offset) + 1
           AS first_missing,
       record_offset - 1 AS last_missing,
       record_offset - first_missing AS missing_count,
       arrived_ms AS resumed_ms
FROM records
QUALIFY missing_count > 0
