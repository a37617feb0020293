SELECT ad_id, minute_ms, count(*) AS click_count,
       coalesce(sum(count(*)) OVER (
           PARTITION BY ad_id ORDER BY minute_ms RANGE BETWEEN 1800000 PRECEDING AND 1 PRECEDING
       ), 0)::BIGINT AS prior_clicks,
       count(DISTINCT user_id) AS user_count
FROM logged
GROUP BY ad_id, minute_ms
QUALIFY click_count >= 10 AND 6 * click_count > prior_clicks
