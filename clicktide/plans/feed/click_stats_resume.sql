WITH positions AS (
    SELECT topic, partition_id, arg_max(next_offset, (committed_at, next_offset)) AS start_offset
    FROM offset_commits
    WHERE consumer_group = 'stats'
    GROUP BY ALL
), marked AS (
    SELECT *, start_offset IS NULL OR record_offset >= start_offset AS is_read,
           fields[3] IN (SELECT user_id FROM user_blacklist) AS is_listed
    FROM records LEFT JOIN positions USING (topic, partition_id)
)
SELECT topic, partition_id, start_offset,
       max(record_offset) FILTER (is_read) AS last_offset,
       count(*) FILTER (is_read AND reason IS NOT NULL) AS rejected,
       count(*) FILTER (is_read AND reason IS NULL AND is_listed) AS blocked,
       count(*) FILTER (is_read AND reason IS NULL AND NOT is_listed) AS counted
FROM marked
GROUP BY topic, partition_id, start_offset
