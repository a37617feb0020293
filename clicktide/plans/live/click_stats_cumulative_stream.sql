WITH numbered AS (
    SELECT *, row_number() OVER (
               PARTITION BY click_ms, ip, user_id, ad_id, province, city ORDER BY batch_ms) AS copy
    FROM unlisted_feed
), totals AS (
    SELECT user_id, batch_ms,
           sum(CASE copy WHEN 1 THEN 1 WHEN 2 THEN -1 ELSE 0 END) OVER (
               PARTITION BY click_day, user_id, ad_id ORDER BY batch_ms) AS total
    FROM numbered
), bans AS (
    SELECT user_id, min(batch_ms) AS listed_ms FROM totals WHERE total > 50 GROUP BY ALL
), kept AS (
    SELECT * FROM unlisted_feed LEFT JOIN bans USING (user_id)
    WHERE listed_ms IS NULL OR batch_ms <= listed_ms
)
SELECT table_name, click_day, click_hour, click_minute, user_id, ad_id, province, city, click_count
FROM (
    SELECT 'blacklist' AS table_name, user_id
    FROM (SELECT user_id FROM user_blacklist UNION SELECT user_id FROM bans)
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
