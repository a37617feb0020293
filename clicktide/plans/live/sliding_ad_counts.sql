WITH entries AS (
    SELECT ad_id, floor(click_ms / 5000)::BIGINT * 5000 + 5000 AS window_end_ms FROM logged
), steps AS (
    SELECT ad_id, window_end_ms, 1 AS step FROM entries
    UNION ALL
    SELECT ad_id, window_end_ms + 1800000, -1 FROM entries
)
SELECT ad_id, window_end_ms,
       (sum(sum(step)) OVER (PARTITION BY ad_id ORDER BY window_end_ms))::BIGINT AS click_count
FROM steps
GROUP BY ad_id, window_end_ms
HAVING sum(step) <> 0
