WITH daily AS (
    SELECT user_id, count(*) AS clicks, count(*) FILTER (is_valid) AS valid
    FROM judged_log
    GROUP BY click_day, user_id, ad_id
), verdicts AS (
    SELECT user_id, arg_max(is_fraud, (reviewed_at, review_id)) AS is_fraud
    FROM fraud_reviews
    WHERE is_fraud IS NOT NULL
    GROUP BY ALL
), users AS (
    SELECT user_id, is_fraud, sum(clicks) AS clicks, max(valid) AS peak
    FROM daily LEFT JOIN verdicts USING (user_id)
    GROUP BY ALL
)
SELECT threshold::INTEGER AS threshold, count(user_id) AS banned_users,
       coalesce(sum(clicks), 0)::BIGINT AS removed_clicks,
       count(*) FILTER (is_fraud) AS fraud_users, count(*) FILTER (NOT is_fraud) AS honest_users
FROM range(10, 101, 10) AS limits(threshold) LEFT JOIN users ON peak > threshold
GROUP BY threshold
