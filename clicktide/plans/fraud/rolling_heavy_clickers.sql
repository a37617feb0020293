WITH counted AS (
    SELECT user_id, ad_id, click_ms,
           count(*) OVER (PARTITION BY user_id, ad_id ORDER BY click_ms RANGE 86399999 PRECEDING)
               AS in_24_hours,
           count(*) OVER (PARTITION BY user_id, ad_id, click_day) AS in_day
    FROM judged_log
    WHERE is_valid
)
SELECT user_id, ad_id, max(in_24_hours) AS peak_clicks,
       first(click_ms ORDER BY in_24_hours DESC, click_ms) AS peak_end_ms,
       max(in_day) > 50 AS caught_by_day_rule
FROM counted
GROUP BY user_id, ad_id
HAVING peak_clicks > 50
