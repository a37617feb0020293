SELECT click_day, ad_id, province, city,
       sum(stored)::BIGINT AS old_count,
       coalesce(sum(banned), 0)::BIGINT AS banned_clicks,
       greatest(old_count - banned_clicks, 0) AS click_count
FROM (
    SELECT click_day, ad_id, province, city, coalesce(click_count, 0) AS stored
    FROM stored_ad_counts
    UNION ALL BY NAME
    SELECT click_day, ad_id, province, city, click_count AS banned
    FROM stored_user_clicks SEMI JOIN user_blacklist USING (user_id)
)
GROUP BY click_day, ad_id, province, city
HAVING count(stored) > 0
