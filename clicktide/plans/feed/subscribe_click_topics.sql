SELECT topic, partition_id, record_offset, arrived_ms, record_key, payload
FROM records
WHERE topic IN ('web_clicks', 'app_clicks')
