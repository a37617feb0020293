SELECT strftime(wall_clock, '%Y-%m-%d') AS click_day, strftime(wall_clock, '%H') AS click_hour,
       strftime(wall_clock, '%M') AS click_minute, ad_id, count(*) AS click_count
FROM (
    SELECT ad_id, timezone('Asia/Shanghai', timezone('UTC', epoch_ms(click_ms))) AS wall_clock
    FROM logged
)
GROUP BY ALL
