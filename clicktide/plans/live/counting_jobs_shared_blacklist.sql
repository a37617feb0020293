WITH convicted AS (
    SELECT user_id, min(epoch_us(reviewed_at)) AS listed_us
    FROM fraud_reviews WHERE is_fraud GROUP BY ALL
), kept AS (
    SELECT * FROM unlisted_feed LEFT JOIN convicted USING (user_id)
    WHERE listed_us IS NULL OR batch_ms * 1000 <= listed_us
)
SELECT table_name, click_day, click_hour, click_minute, ip, user_id, ad_id, province, city,
       click_count
FROM (
    SELECT 'user_clicks' AS table_name, click_day, ip, user_id, ad_id, province, city,
           count(*) AS click_count
    FROM kept WHERE is_valid GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'ad_counts' AS table_name, click_day, ad_id, province, city, count(*) AS click_count
    FROM kept GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'top_ads' AS table_name, click_day, province, ad_id, count(*) AS click_count
    FROM kept GROUP BY click_day, province, ad_id
    QUALIFY row_number() OVER (PARTITION BY click_day, province ORDER BY count(*) DESC, ad_id) <= 5
    UNION ALL BY NAME
    SELECT 'ad_trend' AS table_name, click_day, click_hour, click_minute, ad_id,
           count(*) AS click_count
    FROM kept GROUP BY ALL
)
