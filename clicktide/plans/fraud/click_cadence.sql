WITH gaps AS (
    SELECT click_day, user_id, ad_id,
           click_ms - lag(click_ms) OVER (PARTITION BY click_day, user_id, ad_id ORDER BY click_ms)
               AS gap
    FROM (SELECT DISTINCT click_day, user_id, ad_id, click_ms FROM logged)
)
SELECT click_day, user_id, ad_id, count(gap) AS gap_count, min(gap) AS min_gap_ms,
       median(gap) AS median_gap_ms, stddev_pop(gap) / avg(gap) AS gap_variation
FROM gaps
GROUP BY click_day, user_id, ad_id
HAVING gap_count >= 2
