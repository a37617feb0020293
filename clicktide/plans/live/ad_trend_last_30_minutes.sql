SELECT ad_id, click_day, click_hour, click_minute, count(*) AS click_count
FROM unlisted_feed
WHERE batch_ms > (SELECT max(batch_ms) FROM records) - 1800000
GROUP BY ALL
