SELECT click_day, ad_id,
       coalesce(sum(by_user), 0)::BIGINT AS user_total,
       coalesce(sum(by_place), 0)::BIGINT AS geo_total,
       coalesce(sum(by_minute), 0)::BIGINT AS trend_total,
       geo_total = trend_total AND user_total <= geo_total AS is_consistent
FROM (
    SELECT click_day, ad_id, click_count AS by_user FROM stored_user_clicks
    UNION ALL BY NAME
    SELECT click_day, ad_id, click_count AS by_place FROM stored_ad_counts
    UNION ALL BY NAME
    SELECT click_day, ad_id, click_count AS by_minute FROM stored_ad_trend
)
GROUP BY click_day, ad_id
