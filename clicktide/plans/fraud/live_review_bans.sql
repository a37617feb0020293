WITH judged AS (
    SELECT click_day, ad_id,
           coalesce(
               (SELECT arg_max(is_fraud, (reviewed_at, review_id))
                FROM fraud_reviews AS review
                WHERE review.user_id = fed.user_id AND is_fraud IS NOT NULL
                  AND floor(epoch_us(reviewed_at) / 1000)::BIGINT < batch_ms),
               user_id IN (SELECT user_id FROM user_blacklist)) AS is_blocked
    FROM fed
)
SELECT click_day, ad_id, count(*) FILTER (NOT is_blocked) AS passed_clicks,
       count(*) FILTER (is_blocked) AS blocked_clicks
FROM judged
GROUP BY click_day, ad_id
