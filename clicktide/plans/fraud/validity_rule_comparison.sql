SELECT click_day, user_id, ad_id, count(*) AS all_clicks,
       count(*) FILTER (is_valid) AS batch_valid,
       count(*) FILTER (copies = 1) AS cumulative_valid,
       CASE WHEN cumulative_valid > 50 THEN 'both'
            WHEN batch_valid > 50 THEN 'batch_only'
            ELSE 'neither'
       END AS flagged_by
FROM (
    SELECT *, count(*) OVER (PARTITION BY click_ms, ip, user_id, ad_id, province, city) AS copies
    FROM judged_log
)
GROUP BY click_day, user_id, ad_id
HAVING all_clicks > 50
