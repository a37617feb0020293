WITH classed AS (
    SELECT click_day, ad_id,
           CASE WHEN user_id IN (SELECT user_id FROM user_blacklist) THEN 'blacklisted'
                WHEN NOT is_valid THEN 'repeated'
                WHEN count(*) FILTER (is_valid) OVER (PARTITION BY click_day, user_id, ad_id) > 50
                     THEN 'excessive'
                ELSE 'clean'
           END AS class
    FROM judged_log
)
SELECT click_day, ad_id, count(*) AS total_clicks,
       count(*) FILTER (class = 'blacklisted') AS blacklisted_clicks,
       count(*) FILTER (class = 'repeated') AS repeated_clicks,
       count(*) FILTER (class = 'excessive') AS excessive_clicks,
       count(*) FILTER (class = 'clean') AS clean_clicks
FROM classed
GROUP BY click_day, ad_id
