WITH earlier AS (
    SELECT click_day, user_id, ad_id, sum(click_count) AS stored
    FROM stored_user_clicks
    GROUP BY ALL
), totals AS (
    SELECT user_id, batch_ms,
           coalesce(stored, 0)
               + count(*) OVER (PARTITION BY click_day, user_id, ad_id ORDER BY batch_ms) AS total
    FROM unlisted_feed LEFT JOIN earlier USING (click_day, user_id, ad_id)
    WHERE is_valid
), listed AS (
    SELECT user_id, min(batch_ms) AS listed_batch_ms FROM totals WHERE total > 50 GROUP BY ALL
    UNION ALL
    SELECT user_id, NULL FROM user_blacklist
)
SELECT user_id, listed_batch_ms,
       count(batch_ms) FILTER (listed_batch_ms IS NULL OR batch_ms > listed_batch_ms)
           AS dropped_clicks
FROM listed LEFT JOIN fed USING (user_id)
GROUP BY user_id, listed_batch_ms
