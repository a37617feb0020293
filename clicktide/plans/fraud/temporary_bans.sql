WITH RECURSIVE minutes AS (
    SELECT user_id, floor(arrived_ms / 60000)::BIGINT * 60000 AS start_ms, count(*) AS clicks
    FROM logged
    GROUP BY ALL
), triggers AS (
    SELECT user_id, min(start_ms) AS trigger_ms FROM minutes WHERE clicks > 10 GROUP BY user_id
    UNION ALL
    SELECT user_id, min(start_ms)
    FROM minutes JOIN triggers USING (user_id)
    WHERE clicks > 10 AND start_ms >= trigger_ms + 360000
    GROUP BY user_id
)
SELECT user_id, trigger_ms + 60000 AS ban_start_ms, trigger_ms + 360000 AS ban_end_ms,
       sum(if(start_ms = trigger_ms, clicks, 0))::BIGINT AS trigger_clicks,
       sum(if(start_ms > trigger_ms, clicks, 0))::BIGINT AS dropped_clicks
FROM triggers JOIN minutes USING (user_id)
WHERE start_ms BETWEEN trigger_ms AND trigger_ms + 300000
GROUP BY user_id, trigger_ms
