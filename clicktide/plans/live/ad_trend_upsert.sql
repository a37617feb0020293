SELECT click_day, click_hour, click_minute, ad_id,
       coalesce(nullif(count(click_ms), 0), sum(click_count), 0)::BIGINT AS click_count
FROM (SELECT * FROM stored_ad_trend UNION ALL BY NAME SELECT * FROM unlisted_feed)
GROUP BY ALL
