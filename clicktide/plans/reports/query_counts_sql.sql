SELECT ad_id, sum(click_count)::BIGINT AS total_clicks, count(DISTINCT click_day) AS active_days,
       count(DISTINCT province) AS province_count, max(click_count) AS best_count,
       min(click_day) AS first_day, max(click_day) AS last_day
FROM (SELECT click_day, ad_id, province, count(*) AS click_count FROM logged GROUP BY ALL)
GROUP BY ad_id
