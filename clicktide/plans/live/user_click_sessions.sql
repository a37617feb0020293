WITH paused AS (
    SELECT *, click_ms - lag(click_ms) OVER (PARTITION BY user_id ORDER BY click_ms) AS pause
    FROM logged
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY user_id ORDER BY click_ms) AS nth
    FROM paused
)
SELECT user_id, min(click_ms) AS start_ms, max(click_ms) AS end_ms, count(*) AS click_count,
       count(DISTINCT ad_id) AS ad_count
FROM numbered
GROUP BY user_id, nth
