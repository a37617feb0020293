SELECT ad_id, floor(epoch_us(clicked_at) / 60000000)::BIGINT * 60000 AS minute_ms,
       count(*) AS click_count
FROM click_log
WHERE COLUMNS(*) IS NOT NULL AND abs(epoch_us(arrived_at) - epoch_us(clicked_at)) <= 1800000000
GROUP BY ALL
