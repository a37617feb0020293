SELECT topic, partition_id, record_offset, payload, reason FROM records WHERE reason IS NOT NULL
