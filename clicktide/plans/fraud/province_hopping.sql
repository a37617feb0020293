WITH neighbours AS (
    SELECT user_id, click_ms, click_ms - lag(click_ms) OVER timeline AS gap_ms,
           province <> lag(province) OVER timeline AS has_moved
    FROM logged
    WINDOW timeline AS (PARTITION BY user_id ORDER BY click_ms, province)
)
SELECT user_id, count(*) AS hop_count, min(gap_ms) AS shortest_gap_ms, min(click_ms) AS first_hop_ms
FROM neighbours
WHERE has_moved AND gap_ms <= 600000
GROUP BY user_id
