WITH cleared AS (
    SELECT user_id
    FROM fraud_reviews SEMI JOIN user_blacklist USING (user_id)
    WHERE is_fraud IS NOT NULL
    GROUP BY user_id
    HAVING NOT last(is_fraud ORDER BY reviewed_at, review_id)
), totals AS (
    SELECT click_day, ad_id, province, city, coalesce(sum(click_count), 0)::BIGINT AS total,
           bool_or(is_restored) AS is_restored
    FROM (
        SELECT click_day, ad_id, province, city, 1 AS click_count, true AS is_restored
        FROM logged SEMI JOIN cleared USING (user_id)
        UNION ALL BY NAME
        FROM stored_ad_counts
    )
    GROUP BY ALL
)
SELECT table_name, click_day, user_id, ad_id, province, city, click_count
FROM (
    SELECT 'blacklist' AS table_name, user_id FROM user_blacklist ANTI JOIN cleared USING (user_id)
    UNION ALL BY NAME
    SELECT 'ad_counts' AS table_name, click_day, ad_id, province, city, total AS click_count
    FROM totals
    UNION ALL BY NAME
    SELECT 'top_ads' AS table_name, click_day, province, ad_id, sum(total)::BIGINT AS click_count
    FROM totals SEMI JOIN (FROM totals WHERE is_restored) USING (click_day, province)
    WHERE ad_id IS NOT NULL
    GROUP BY click_day, province, ad_id
    WINDOW standing AS (PARTITION BY click_day, province ORDER BY sum(total) DESC, ad_id)
    QUALIFY row_number() OVER standing <= 5
)
