WITH horizon AS (
    SELECT (floor(max(arrived_ms) / 60000)::BIGINT - unnest(range(30))) * 60000 AS minute_ms
    FROM logged
), grid AS (
    SELECT ad_id, unnest((SELECT list(minute_ms) FROM horizon)) AS minute_ms
    FROM (SELECT DISTINCT ad_id FROM logged SEMI JOIN horizon USING (minute_ms))
)
SELECT ad_id, minute_ms, count(click_ms) AS click_count,
       (sum(count(click_ms)) OVER (PARTITION BY ad_id ORDER BY minute_ms))::BIGINT AS running_clicks
FROM grid LEFT JOIN logged USING (ad_id, minute_ms)
GROUP BY ad_id, minute_ms
