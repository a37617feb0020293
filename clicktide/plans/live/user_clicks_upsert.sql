SELECT click_day, ip, user_id, ad_id, province, city,
       coalesce(sum(click_count), 0)::BIGINT AS click_count
FROM (
    SELECT * FROM stored_user_clicks
    UNION ALL BY NAME
    SELECT *, 1 AS click_count FROM unlisted_feed WHERE is_valid
)
GROUP BY ALL
