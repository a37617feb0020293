SELECT click_day, ad_id, province, city,
       coalesce(nullif(count(click_ms), 0), sum(click_count), 0)::BIGINT AS click_count
FROM (SELECT * FROM stored_ad_counts UNION ALL BY NAME SELECT * FROM unlisted_feed)
GROUP BY ALL
