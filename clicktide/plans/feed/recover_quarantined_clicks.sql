WITH split AS (
    SELECT topic, partition_id, record_offset,
           CASE WHEN len(fields) = 1 AND len(string_split(payload, ',')) = 6
                THEN string_split(payload, ',') ELSE fields END AS parts,
           try_strptime(parts[1], '%Y-%m-%dT%H:%M:%S.%g') AS iso,
           CASE WHEN strftime(iso, '%Y-%m-%dT%H:%M:%S.%g') = parts[1]
                THEN epoch_ms(iso)::VARCHAR ELSE parts[1] END AS digits,
           coalesce(len(parts) >= 6 AND NOT list_contains(parts[1:6], '')
                    AND regexp_full_match(digits, '[0-9]{1,13}'), false) AS is_recovered,
           CASE WHEN is_recovered THEN [digits] || parts[2:6] END AS click
    FROM records
    WHERE reason IS NOT NULL
)
SELECT topic, partition_id, record_offset, is_recovered, click[1]::BIGINT AS click_ms,
       click[2] AS ip, click[3] AS user_id, click[4] AS ad_id, click[5] AS province,
       click[6] AS city
FROM split
