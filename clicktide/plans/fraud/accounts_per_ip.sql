SELECT grain, floor(click_ms / width)::BIGINT * width AS bucket_ms, ip,
       count(DISTINCT user_id) AS account_count, count(*) AS click_count
FROM (SELECT *, unnest(['hour', 'day']) AS grain, unnest([3600000, 86400000]) AS width FROM logged)
GROUP BY ALL
