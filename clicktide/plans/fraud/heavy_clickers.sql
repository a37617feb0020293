SELECT click_day, user_id, ad_id, count(*) AS click_count,
       list(arrived_ms ORDER BY arrived_ms)[51] AS passed_ms
FROM judged_log
WHERE is_valid
GROUP BY click_day, user_id, ad_id
HAVING count(*) > 50
