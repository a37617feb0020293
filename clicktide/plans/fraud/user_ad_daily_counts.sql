SELECT click_day, user_id, ad_id, count(*) AS click_count
FROM judged_log
WHERE is_valid
GROUP BY ALL
