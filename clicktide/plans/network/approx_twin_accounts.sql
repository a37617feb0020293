WITH footprints AS (
    SELECT user_id, ad_id, floor(click_ms / 3600000) AS slot,
           count(*) OVER (PARTITION BY user_id) AS size
    FROM logged
    GROUP BY user_id, ad_id, slot
    QUALIFY size >= 5
)
SELECT a.user_id AS user_a, b.user_id AS user_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM footprints AS a JOIN footprints AS b USING (ad_id, slot)
WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING similarity >= 0.5
