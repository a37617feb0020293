SELECT grain, floor(click_ms / width)::BIGINT * width AS bucket_ms, ad_id, province, city,
       count(*) AS click_count
FROM (
    SELECT *, unnest(['day', 'hour', 'minute', 'raw']) AS grain,
           unnest([86400000, 3600000, 60000, 1]) AS width
    FROM logged
)
GROUP BY ALL
